"""Small test corpora. All text, including any personal data, is synthetic."""

import random
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from faultsieve.llm.tokens import vocabulary_path

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}
# Added to every table to test for collisions with the operators' internal column names.
CONFLICTING_COLUMN_NAMES = (
    "key _key KEPT copies rate rows words id ids slot shard bucket draw size record length offset start piece "
    "fingerprint component_id root group vector score held_out result spans domain a.b "
    "turns path node depth leaf digest tree position name copy witness presented content features count lot"
).split()
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or".split(),
    "de": "sch ein ung ch ie ü ä keit ver ge zu pf tz ß".split(),
    "fr": "eau é è ou oi que ai eux ç elle ment ê tre".split(),
    "el": "κα το με συ πο λη νι ρο".split(),
}


def prose(seed, words=120, lang="en"):
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [30, 2, 1])[0] for word in random_words
    ).rstrip()


def document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


@cache
def odd_documents():
    """Return typical rows plus edge cases: nulls in each column, blank and very long texts, duplicate rows and ids."""
    return (
        *(document(doc_id, prose(doc_id, 60 + 45 * doc_id)) for doc_id in range(20)),
        document(20, None),
        document(21, ""),
        document(22, " \t\r\n\x0b\x0c "),
        document(23, "One"),
        document(24, "two  Words here \U0001f600\x00 <|endoftext|> it's"),
        document(25, prose(25, 40_000)),
        document(26, "x" * 30_000),
        document(27, prose(27), lang=None, source=None),
        document(28, prose(3, 195)),
        document(29, prose(29) + " call +1 (415) 555-2671 now"),
        document(-(2**40), prose(30)),
        document(None, prose(31)),
        document(None, None, None, None),
        *[document(32, prose(32))] * 3,
        document(33, prose(33)),
        document(33, prose(34)),
    )


def write_table(data_dir, rows, name="documents", parts=3):
    """Write the rows as a Parquet table split into ``parts`` files and return the data directory."""
    schema = pa.schema(
        SCHEMAS[name] | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
    )
    records = [
        dict(
            zip(
                schema.names,
                [*row, *["clash"] * len(CONFLICTING_COLUMN_NAMES)],
                strict=True,
            )
        )
        for row in rows
    ]
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True)
    for part in range(parts):
        pq.write_table(
            pa.Table.from_pylist(records[part::parts], schema),
            table_dir / f"part-{part}.parquet",
        )
    return str(data_dir)


def table(spark, data_dir, rows, name="documents", parts=3):
    return spark.read.parquet(
        f"{write_table(data_dir, rows, name, parts)}/{name}.parquet"
    )


def bag(frame, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    )


def as_documents(frame):
    """Collect the rows as a multiset of documents, asserting that the extra columns are unchanged."""
    assert frame.columns == [*SCHEMAS["documents"], *CONFLICTING_COLUMN_NAMES]
    rows = frame.collect()
    assert all(set(row[5:]) == {"clash"} for row in rows)
    return Counter(row[:5] for row in rows)


def compute_reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component using depth-first search."""
    neighbours = {node: [] for node in nodes}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(vocabulary_path(name))


def encode_text(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids
