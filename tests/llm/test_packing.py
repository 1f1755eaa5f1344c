"""Tests for sequence packing against a reference that runs the same algorithm one chunk at a time."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cardwright.llm import packing, queries
from tests.builders import collect_rows, stored_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose


def reference_sequence_lengths(lengths, capacity):
    """Pack chunks one at a time and return the sequence lengths in ascending order."""
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop(0))
        if paired_length := next(
            (
                length
                for length in large_lengths
                if sequence_lengths[-1] + length <= capacity
            ),
            None,
        ):
            large_lengths.remove(paired_length)
            sequence_lengths[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [
            used for used in sequence_lengths if used + length <= capacity
        ]:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def get_validated_sequence_lengths(placements):
    """Assert that (sequence, offset, length) triples have no gaps or overlaps and return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def extract_placements(rows):
    return [(row["sequence_id"], row["offset"], row["length"]) for row in rows]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@example([10] * 7 + [11] * 5 + [15] * 3 + [30, 19, 1])
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    sorted_lengths, placements = sorted(lengths), {}
    for run in packing.plan_slots(Counter(lengths), 30):
        for i in range(run.n_pieces):
            sequence_index, slot_index = divmod(i, run.per_sequence)
            assert sorted_lengths[run.first_rank + i] == run.slot_length
            offset = run.first_offset + slot_index * run.slot_length
            placements[run.first_rank + i] = (
                run.first_sequence + sequence_index,
                offset,
                run.slot_length,
            )
    assert len(placements) == len(lengths)
    assert get_validated_sequence_lengths(
        placements.values()
    ) == reference_sequence_lengths(lengths, 30)


def test_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(1)
    histogram = {
        length: rng.randint(1, 10**9) * 2048 // length for length in range(1, 2049)
    }
    slots = packing.plan_slots(histogram, 2048)
    assert sum(run.n_pieces for run in slots) == sum(histogram.values()) > 10**12
    assert len(slots) < 20_000


def test_handles_length_skew_duplicate_rows_and_invalid_lengths(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    lengths = [rng.choice([7, rng.randint(1, 100)]) for _ in range(1500)]
    table = pa.table(
        {
            "length": [*lengths, None, 0, 101],
            "doc_id": [1, 1, None] * 501,
            "piece": [0] * 1503,
        }
    )
    rows = collect_rows(
        packing.pack_chunks(session.createDataFrame(table), capacity=100)
    )

    packed_rows = [row for row in rows if row["sequence_id"] is not None]
    assert len(rows) - len(packed_rows) == 3
    assert get_validated_sequence_lengths(
        extract_placements(packed_rows)
    ) == reference_sequence_lengths(lengths, 100)


def test_documents_round_trip_through_packed_sequences(spark, word_tokenizer):
    vocabulary, tokenizer = word_tokenizer
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, prose(1, 3000)]
    packed_df = packing.pack_chunks(
        packing.chunk_documents(
            spark.createDataFrame(documents(texts)), vocabulary, 64
        ),
        64,
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(packing.assemble_sequences(packed_df))
    }

    token_ids_by_doc = defaultdict(list)
    for chunk in collect_rows(packed_df.orderBy("doc_id", "piece")):
        sequence = sequences[chunk["sequence_id"]]
        assert (
            chunk["start"]
            == len(token_ids_by_doc[chunk["doc_id"]])
            == 64 * chunk["piece"]
        )
        assert chunk["offset"] in sequence["offsets"]
        token_ids = np.frombuffer(
            sequence["ids"], "<u4", chunk["length"], 4 * chunk["offset"]
        )
        token_ids_by_doc[chunk["doc_id"]] += token_ids.tolist()
    assert list(token_ids_by_doc.values()) == [
        [*tokenizer.encode(text or "").ids, 0] for text in texts
    ]


def test_sample_corpus_packs_with_high_efficiency(spark, sample_dir, word_tokenizer):
    expected = set()
    for row in stored_rows(sample_dir, "documents"):
        token_ids = np.array([*word_tokenizer[1].encode(row["text"]).ids, 0], "<u4")
        chunks = enumerate(np.split(token_ids, range(2048, len(token_ids), 2048)))
        expected |= {
            (row["doc_id"], n, 2048 * n, len(chunk), zlib.crc32(chunk.tobytes()))
            for n, chunk in chunks
        }

    rows = collect_rows(queries.packed_pieces(spark, sample_dir))
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    sequence_lengths = get_validated_sequence_lengths(extract_placements(rows))
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )
