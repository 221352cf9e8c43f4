import random
import re
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from faultsieve.llm import queries, simhash
from faultsieve.sources.storage import create_local_dataframe
from tests.llm.corpus import (
    as_documents,
    bag,
    document,
    compute_reference_components,
    odd_documents,
    prose,
    table,
    write_table,
)
from tests.support import count_shuffled_rows


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_hamming_radius(fingerprints, radius=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def make_revision_chain(count):
    """Yield successive revisions of a document whose small edits accumulate, so the last is dissimilar to the first."""
    words = prose("base", 900).split(" ")
    rng = random.Random(2)
    for revision in range(count):
        words[rng.randrange(len(words))] = f"edit{revision}"
        yield document(100 + revision, " ".join(words))


@given(st.text("aAbÉé \t\n\x0b\x1c ", max_size=40))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(
        text.encode()
    ) % 2**64 == compute_reference_fingerprint(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash.fingerprint(b"again " * 140_000) == simhash.fingerprint(
        b"again " * 4
    )


@given(st.integers(0, 6), st.data())
def test_some_covering_mask_excludes_differing_bits_at_every_level(radius, data):
    differing_bits = sum(
        1 << bit for bit in data.draw(st.sets(st.integers(0, 63), max_size=radius))
    )
    matched_bits = 0
    while 64 - (matched_bits % 2**64).bit_count() > radius:
        masks = simhash.covering_masks(radius, matched_bits)
        assert all(
            mask != matched_bits
            and mask & matched_bits == matched_bits
            and -(2**63) <= mask < 2**63
            for mask in masks
        )
        matched_bits = next(mask for mask in masks if not mask & differing_bits)


@pytest.mark.parametrize("bucket_limit", [16, simhash.MAX_BUCKET_SIZE])
def test_connected_components_match_all_pairs_with_oversized_buckets(
    spark, bucket_limit
):
    rng, fingerprints = random.Random(3), set()
    for cluster_size, num_variable_bits in [(400, 22), *[(6, 64)] * 60]:
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), num_variable_bits
        )
        bit_flips = (
            rng.sample(variable_bits, rng.randint(0, 6)) for _ in range(cluster_size)
        )
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        }
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    links = simhash.find_fingerprint_links(
        fingerprints_df, bucket_limit=bucket_limit
    ).collect()
    assert compute_reference_components(
        fingerprints, links
    ) == compute_reference_components(
        fingerprints, find_pairs_within_hamming_radius(fingerprints)
    )


def test_groups_match_brute_force_without_broadcasts(spark, setting, tmp_path):
    setting("spark.faultsieve.broadcastRows", 2)
    docs = [*odd_documents(), *make_revision_chain(30)]
    fingerprints = [compute_reference_fingerprint(text) for _, text, *_ in docs]
    roots = compute_reference_components(
        fingerprints, find_pairs_within_hamming_radius(set(fingerprints))
    )
    assert (
        max((fingerprint ^ root).bit_count() for fingerprint, root in roots.items()) > 4
    )

    def get_component_id(fingerprint):
        ids = (
            doc[0]
            for doc, other in zip(docs, fingerprints, strict=True)
            if roots[other] == roots[fingerprint]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    result_df = queries.simhash_near_duplicates(spark, write_table(tmp_path, docs))
    expected = Counter(
        (doc[0], f"{value:016x}", get_component_id(value))
        for doc, value in zip(docs, fingerprints, strict=True)
    )
    assert bag(result_df, "doc_id", "fingerprint", "component_id") == expected


def test_deduplication_keeps_exactly_one_row_per_group(spark, tmp_path):
    long_text, other_text = prose(1, 5000), prose(2)
    expected = [
        document(1, long_text),
        document(3, other_text),
        document(5, None),
        document(None, prose(3)),
        document(1, prose(4)),
    ]
    duplicates = [
        document(2, long_text + " more"),
        document(3, other_text),
        document(None, other_text.upper()),
        document(6, " "),
    ]
    assert as_documents(
        simhash.drop_near_duplicates(table(spark, tmp_path, duplicates + expected))
    ) == Counter(expected)


@pytest.mark.parametrize(("broadcast_rows", "most_moved"), [(1000, 3), (2, 3 + 103)])
def test_unique_texts_are_shuffled_at_most_once_and_never_with_broadcast(
    spark, setting, tmp_path, broadcast_rows, most_moved
):
    setting("spark.faultsieve.broadcastRows", broadcast_rows)
    docs = [
        *(document(i, prose(i % 90)) for i in range(100)),
        *[document(100, prose(100))] * 3,
    ]
    deduplicated_df = simhash.drop_near_duplicates(table(spark, tmp_path, docs))
    assert as_documents(deduplicated_df) == Counter([*docs[:90], docs[-1]])
    assert 0 < count_shuffled_rows(deduplicated_df, "n_chars") <= most_moved


def test_empty_table_produces_no_groups(spark, empty_corpus):
    assert queries.simhash_near_duplicates(spark, empty_corpus).collect() == []
