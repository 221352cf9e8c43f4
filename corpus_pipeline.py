"""Build packed training sequences from raw documents: filter, deduplicate, pseudonymize, mix and pack.

Each stage takes a session, the output of the previous stage, and the data directory. All stages except the last
preserve the input schema. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from faultsieve.llm import mixing, packing, pseudonyms, quality, simhash
from faultsieve.llm.domains import fit_domain_classifier
from faultsieve.llm.queries import (
    PACKED_END_ID,
    SECRET_CONFIG_KEY,
    get_pseudonym_secret,
    read_corpus_table,
    read_domain_labels,
)
from faultsieve.llm.tokens import vocabulary_path
from faultsieve.session import open_session
from faultsieve.sources.storage import (
    make_unique_path,
    resolve_output_dir,
    write_and_reload,
)

log = logging.getLogger("faultsieve.llm.pipeline")

# Quality filtering runs before mixing, so the low-quality domain needs no weight.
MIXTURE_WEIGHTS = {"clean": 0.97, "toxic": 0.03}


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or their language and source thresholds, including null or empty text."""
    return quality.drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate, keeping the row with the smallest id in each near-duplicate group. Includes exact duplicates."""
    return simhash.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in the text with pseudonyms. All rows are kept, and null or empty text is unchanged."""
    return pseudonyms.pseudonymize_documents(docs, get_pseudonym_secret(spark))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the largest mixture with the target weights, without replacement. Keep all rows if no labels are usable.

    The toxic weight is an upper bound, so clean text is never downsampled just to raise the toxic fraction.
    Null or empty text has zero weight and is sampled at the same rate as text with no informative words.
    """
    labels_df = read_domain_labels(spark, sf_dir).filter(
        col("domain").isin(*MIXTURE_WEIGHTS)
    )
    classifier = fit_domain_classifier(docs, labels_df)
    plan = mixing.plan_mixture(
        docs, classifier, MIXTURE_WEIGHTS, budget=None, max_rate=1.0, ceilings=["toxic"]
    )
    return mixing.sample_mixture(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    chunks_df = packing.split_into_pieces(docs, vocabulary_path(), PACKED_END_ID)
    return packing.pack_pieces(chunks_df.withColumn("ids_crc32", crc32("ids")))


PIPELINE_STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pseudonyms", replace_personal_data),
    ("domain_mixing", mix_domains),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to ``<base_dir>/<stage>`` and reading it back.

    Results that still contain PII go to ``raw_dir``, which defaults to a path under the checkpoint directory.
    ``output`` only receives the results of the pseudonymization stage and later stages.
    """
    output = resolve_output_dir(spark, output, "corpus")
    base_dir = raw_dir or make_unique_path(spark, "raw-stages")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        base_dir = output if stage is replace_personal_data else base_dir
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
        log.info("wrote %s/%s", base_dir, name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with the tables documents and labels"
    )
    parser.add_argument(
        "-o",
        "--output",
        required=True,
        help="a new folder for the results that are pseudonymized",
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("faultsieve").setLevel(logging.INFO)
    spark = open_session("corpus pipeline")
    if not spark.conf.get(SECRET_CONFIG_KEY, None):
        parser.error(
            f"set {SECRET_CONFIG_KEY}: without a secret, anyone could reverse the pseudonyms"
        )
    run(spark, options.data, options.output)


if __name__ == "__main__":
    main()
