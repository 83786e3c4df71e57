import io
import random
from collections import defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import assert_rows_equal, by, collect_rows
from tradetrail.llm import bins, bpe, packing, seekable, token_files
from tradetrail.llm.piece_cache import PieceCache
from tradetrail.llm.pretokenize import piece_bounds
from tradetrail.llm.tasks import text_slices
from tradetrail.llm.tokenizer import WordEncoder, vocabulary_path

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS = "byte_bpe_multi_50k.tiktoken"
BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"

edge_case_texts = st.lists(
    st.text("   '''\n\tsrevlLdcqΣ1².,<!é́  \x1c文😀", max_size=30)
)


def build_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def ragged_to_lists(values: np.ndarray, bounds: np.ndarray) -> list[list]:
    return [values[start:stop].tolist() for start, stop in pairwise(bounds)]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def codecs():
    ranks = bpe.parse_ranks(Path(vocabulary_path(RANKS)).read_bytes())
    reference = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.BpeCodec(ranks), reference


@pytest.fixture(scope="module", params=[BYTES, WORDS])
def encoders(request):
    reference = build_reference_tokenizer(request.param)
    return WordEncoder(reference.to_str()), reference


@settings(max_examples=1000, deadline=None)
@given(edge_case_texts)
def test_pretokenizer_matches_reference_regex(texts):
    data = "".join(texts).encode()
    bounds = piece_bounds(pa.array(texts, pa.string()))
    expected = [piece for text in texts for piece in regex.findall(PATTERN, text)]
    assert [data[start:stop].decode() for start, stop in pairwise(bounds)] == expected


@settings(max_examples=300, deadline=None)
@given(edge_case_texts | st.lists(st.text("ab-", max_size=200)) | st.lists(st.text()))
def test_bpe_matches_tiktoken(codecs, texts):
    codec, reference = codecs
    encoded = ragged_to_lists(*codec.encode(pa.array(texts, pa.string())))
    assert encoded == [reference.encode_ordinary(text) for text in texts]


def test_bpe_matches_tiktoken_for_unicode_scripts_and_long_pieces(codecs):
    codec, reference = codecs
    code_points = [*range(0xD800), *range(0xE000, 0x32400)]
    texts = [
        "'s".join(map(chr, code_points)),
        "a" * 5001,
        generate_text(1, 2000).replace(" ", ""),
        " " * 999,
    ]
    assert ragged_to_lists(*codec.encode(pa.array(texts))) == [
        reference.encode_ordinary(t) for t in texts
    ]


def test_piece_cache_encodes_correctly_after_eviction():
    cache_misses = []

    def encode_uncached(pieces):
        cache_misses.extend(pieces)
        return [pack_token_ids(list(piece)) for piece in pieces]

    cache = PieceCache(encode_uncached, max_pieces=4)
    for text in ("abab", "bcd", "ef", "ac"):
        ids, _ = cache.encode(pa.array([text]), np.arange(len(text) + 1))
        assert bytes(ids.tolist()).decode() == text
    assert b"".join(cache_misses) == b"abcdefc"


def test_edge_case_rows_round_trip_through_bpe(spark, codecs):
    reference = codecs[1]
    rows = with_edge_case_rows([generate_text(1, 50), generate_text(2, 450_000)])

    def build_expected_row(doc_id, text):
        ids = reference.encode_ordinary(text or "")
        offsets = list(
            accumulate(map(len, reference.decode_tokens_bytes(ids)), initial=0)
        )[:-1]
        return doc_id, ids, offsets, (text or "").encode()

    encoded = bpe.encode_documents(
        documents(spark, rows), vocabulary_path(RANKS), decode=True
    )
    assert [tuple(row.values()) for row in collect_rows(encoded)] == [
        build_expected_row(*row) for row in rows
    ]
    decoded = bpe.decode_documents(encoded, vocabulary_path(RANKS))
    assert_rows_equal(
        decoded,
        [{"doc_id": doc_id, "decoded": (text or "").encode()} for doc_id, text in rows],
    )


def test_null_token_ids_decode_to_empty_bytes(spark):
    encoded = spark.sql("values (1, null), (2, array(0, null)) as rows(doc_id, ids)")
    decoded = bpe.decode_documents(encoded, vocabulary_path(RANKS))
    assert by("doc_id", decoded, "decoded") == {1: b"", 2: b"!"}


@settings(max_examples=400, deadline=None)
@given(edge_case_texts | st.lists(st.text()))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    encoded = ragged_to_lists(*encoder.encode(pa.array(texts, pa.string()), end_id=7))
    assert encoded == [encode_token_ids(reference, text) + [7] for text in texts]


def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding():
    reference = build_reference_tokenizer(BYTES)
    reference.normalizer = normalizers.Strip()
    ids, _ = WordEncoder(reference.to_str()).encode(pa.array([" two words "]), end_id=0)
    assert ids.tolist() == encode_token_ids(reference, " two words ") + [0]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_improve_packing_respects_capacity_and_never_lowers_squared_fill(lengths):
    sizes = np.array(lengths)
    initial_bins = bins.best_fit_decreasing(sizes, 30)
    fills_before = np.bincount(initial_bins, sizes)
    fills_after = np.bincount(bins.improve_packing(sizes, initial_bins, 30), sizes)
    assert 0 < fills_after.min() and max(fills_before.max(), fills_after.max()) <= 30
    assert (
        len(fills_after) <= len(fills_before)
        and fills_after @ fills_after >= fills_before @ fills_before
    )


def test_improve_packing_uses_fewer_bins_than_best_fit():
    sizes = np.array([5, 4, 4, 3, 2, 2])
    initial_bins = bins.best_fit_decreasing(sizes, 10)
    assert (
        initial_bins.max() + 1,
        bins.improve_packing(sizes, initial_bins, 10).max() + 1,
    ) == (3, 2)

    sizes = np.random.default_rng(1).integers(400, 1000, 3000)
    initial_bins = bins.best_fit_decreasing(sizes, 2048)
    lower_bound = sizes.sum() / 2048
    assert bins.improve_packing(
        sizes, initial_bins, 2048
    ).max() - lower_bound < 0.75 * (initial_bins.max() - lower_bound)


def test_improve_packing_reaches_local_optimum():
    sizes = np.random.default_rng(1).integers(400, 1000, 900)
    assignments = bins.improve_packing(
        sizes, bins.best_fit_decreasing(sizes, 2048), 2048
    )
    fills = np.bincount(assignments, sizes)
    assert fills.max() <= 2048 and len(fills) > np.ceil(sizes.sum() / 2048)
    swap_candidates = [
        (bin_id, sum(subset))
        for bin_id in range(len(fills))
        for n_items in range(3)
        for subset in combinations(sizes[assignments == bin_id], n_items)
    ]
    bin_ids, swap_sizes = np.array(swap_candidates).T
    for bin_id, swap_size in swap_candidates:
        fills_after = fills[bin_id] - swap_size + swap_sizes
        is_improvement = (swap_sizes > swap_size) & (fills_after > fills[bin_ids])
        assert not np.any(is_improvement & (fills_after <= 2048) & (bin_ids != bin_id))


def test_documents_are_split_and_packed_without_gaps(spark):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [*(generate_text(n, rng.randint(1, 70)) for n in range(400)), "a " * 63]
    )
    rows += [(999, generate_text(0, 20_000))]
    reference = build_reference_tokenizer(WORDS)
    expected = []
    for doc_id, text in rows:
        ids = encode_token_ids(reference, text) + [0]
        for piece_index, start in enumerate(range(0, len(ids), 64)):
            piece_tokens = ids[start : start + 64]
            metadata = {"doc_id": doc_id, "piece": piece_index, "start": start}
            expected.append(
                metadata
                | {"length": len(piece_tokens), "ids": pack_token_ids(piece_tokens)}
            )

    pieces = packing.split_documents(
        documents(spark, rows), vocabulary_path(WORDS), 0, capacity=64
    )
    packed = packing.pack_pieces(
        pieces.selectExpr("*", "1 as row_id", "'' as offset"), 64, 500
    )
    assert_rows_equal(
        packed.drop("sequence_id", "offset"), [row | {"row_id": 1} for row in expected]
    )

    sequences = defaultdict(bytes)
    for row in sorted(collect_rows(packed), key=lambda row: row["offset"]):
        assert 4 * row["offset"] == len(sequences[row["sequence_id"]])
        sequences[row["sequence_id"]] += row["ids"]
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= 1.01 * sum(row["length"] for row in expected) / 64
    assert by("sequence_id", packing.assemble_sequences(packed), "ids") == sequences


@pytest.mark.parametrize("length", ["int(null)", "0", "65"])
def test_pack_pieces_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        packing.pack_pieces(spark.sql(f"select {length} as length"), 64)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = with_edge_case_rows(
        [
            *(generate_text(n, 5 * n) for n in range(60)),
            generate_text(0, 450_000),
            "last",
        ]
    )
    path = tmp_path_factory.mktemp("tokens") / "a corpus"
    docs = documents(spark, rows[::-1])
    token_files.write_token_files(
        docs, str(path), vocabulary_path(BYTES), 2, 256, file_tokens=500
    )
    return path, rows


def test_token_files_round_trip_all_documents_in_order(spark, corpus):
    (path, rows), reference = corpus, build_reference_tokenizer(BYTES)
    (path / "tokens-left-by-a-lost-task.zst").write_bytes(b"half a file")
    actual = collect_rows(token_files.read_token_files(spark, str(path)))
    actual.sort(key=lambda row: row["start"])

    doc_ids = [doc_id for doc_id, _ in rows]
    assert [row["doc_id"] for row in actual] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id)
    )
    end_offsets = list(accumulate(row.pop("n_tokens") for row in actual))
    assert [row.pop("start") for row in actual] == [0, *end_offsets[:-1]]
    assert_rows_equal(
        actual,
        [
            {"doc_id": k, "ids": pack_token_ids(encode_token_ids(reference, t) + [2])}
            for k, t in rows
        ],
    )

    subset = token_files.read_token_files(spark, str(path), [3, 4, 41, 7777]).select(
        "doc_id", "ids"
    )
    assert_rows_equal(subset, [row for row in actual if row["doc_id"] in (3, 4, 41)])


def test_task_retry_after_partial_write_does_not_affect_results(
    spark, tmp_path, monkeypatch
):
    def fail_first_attempt(batches, column="text"):
        yield from text_slices(batches, column)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    monkeypatch.setattr(token_files, "text_slices", fail_first_attempt)
    docs = documents(spark, [(None, "a"), (1, "a b")])
    token_files.write_token_files(docs, str(tmp_path), vocabulary_path(BYTES), 2)
    actual = token_files.read_token_files(spark, str(tmp_path))
    assert by("doc_id", actual, "start") == {1: 0, None: 3}
    assert len(list(tmp_path.glob("*.zst"))) == 4


@pytest.mark.parametrize("scheme", ["s3", "s3a", "s3n"])
def test_to_arrow_uri_normalizes_hadoop_s3_schemes(scheme):
    assert (
        token_files.to_arrow_uri(f"{scheme}://bucket/a corpus")
        == "s3://bucket/a%20corpus"
    )


def test_unsupported_filesystem_is_rejected_before_reading_text(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delitem(token_files._SCHEMES, "file")
    unreadable_docs = spark.sql(
        "select 1 as doc_id, string(raise_error('was read')) as text"
    )
    with pytest.raises(ValueError, match="cannot be kept at file:"):
        token_files.write_token_files(unreadable_docs, str(tmp_path), "unused", 2)


def test_existing_corpus_is_not_overwritten(spark, corpus):
    with pytest.raises(FileExistsError):
        token_files.write_token_files(documents(spark, []), str(corpus[0]), "unused", 2)


@pytest.fixture(params=[2, 4])
def token_file(request) -> tuple[bytes, np.ndarray]:
    stream = io.BytesIO()
    ids = np.arange(1000, dtype=f"<u{request.param}")
    writer = seekable.Writer(stream, request.param, frame_tokens=64)
    writer.append(pa.array(range(10)), ids, np.arange(0, 1001, 100))
    writer.finish()
    return stream.getvalue(), ids


def test_standard_zstd_reader_returns_raw_token_ids(token_file):
    content, ids = token_file
    reader = zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    )
    assert reader.read() == ids.tobytes()


def test_corruption_is_detected_only_in_accessed_frames(token_file):
    # Deliberately corrupt the first frame and the end of the file.
    content, ids = token_file
    reader = seekable.Reader(pa.BufferReader(content[:30] + b"\xff\xff" + content[32:]))
    assert reader.read(1, 3).tolist() == ids[100:300].tolist()
    with pytest.raises(seekable.CorruptTokenFile):
        reader.read(0, 1)
    with pytest.raises(seekable.CorruptTokenFile):
        seekable.Reader(pa.BufferReader(content[:-1]))
    wrong_checksum = content[:-25] + bytes(4) + content[-21:]
    with pytest.raises(seekable.CorruptTokenFile, match="does not match"):
        seekable.Reader(pa.BufferReader(wrong_checksum)).read(9, 10)
