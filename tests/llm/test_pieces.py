import random
import struct
from itertools import product

import pytest
import sentencepiece

from stocktide.errors import InputError
from stocktide.llm.piece_lattice import word_key
from stocktide.llm.piece_model import load_piece_model
from stocktide.llm.pieces import join_token_ids, decode_pieces, encode_pieces
from stocktide.llm.queries import piece_model_path
from tests.llm.support import make_dataframe, largest_partition_fraction, generate_text

UNIGRAM, BPE, WORD = 1, 2, 3


def field(number, value):
    """Encode a protobuf field holding a small integer or a byte string under 16 kB."""
    if isinstance(value, int):
        return bytes([number << 3, value])
    return bytes([number << 3 | 2, len(value) & 0x7F | 0x80, len(value) >> 7]) + value


def make_random_model(directory, model_type, trims_spaces=False):
    """Write a model with many tied scores and random pieces over "abc" and the space marker; return its path."""
    rng = random.Random(model_type)
    multichar_pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("abc▁", repeat=size)
        if rng.random() < 0.5
    ]
    entries = [field(1, b"<unk>") + field(3, 2), field(1, b"<s>") + field(3, 3)]
    for piece in [*"abc▁", *multichar_pieces]:
        entries.append(
            field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", -rng.randint(1, 30) / 4)
        )
    specs = field(2, field(3, model_type)) + field(
        3, field(1, b"identity") + field(4, int(trims_spaces))
    )
    path = directory / "made_up.model"
    path.write_bytes(b"".join(field(1, entry) for entry in entries) + specs)
    return str(path)


def assert_matches_sentencepiece(spark, path, texts, **options):
    model = load_piece_model(path)
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(index % 7 or None, text, text) for index, text in enumerate(texts)]
    documents = make_dataframe(spark, rows, "doc_id long, text string, copy string")
    encoded_df = encode_pieces(documents, model, verify=True, **options)
    actual = encoded_df.withColumn(
        "decoded", decode_pieces("token_ids", model)
    ).collect()
    assert sorted(row.copy or "" for row in actual) == sorted(
        text or "" for text in texts
    )
    for row in actual:
        assert row.token_ids == reference.encode(row.copy or ""), row.copy
        assert row.decoded == reference.decode(row.token_ids) and row.owner == "extra"
        assert row.round_trips == (row.decoded == (row.copy or ""))
    return actual


def test_token_ids_match_sentencepiece_and_round_trip(spark):
    rng = random.Random(1)
    edge_cases = [
        None,
        "",
        " ",
        "  two  spaces  ",
        "\ttab\r\nline);\r\n",
        "\x00",
        "<s> <0x41> </s>",
    ]
    edge_cases += ["12345.67", "😀 𠀀 ไทย 日本語"]
    long_texts = [
        " " * 1500,
        "a" * 30_000,
        "=-" * 900,
        generate_text(1, 700).replace(" ", ""),
        generate_text(2, 30_000),
    ]
    english_texts = [
        "Internationalization of the tokenizer's preprocessing: def __init__(self): return x**2"
    ] * 8
    random_texts = ["".join(rng.choices("etaoinshr  .", k=300)) for _ in range(40)]
    actual = assert_matches_sentencepiece(
        spark,
        piece_model_path(),
        edge_cases + long_texts + english_texts + random_texts,
        shared_words=50,
    )
    assert all(row.decoded == (row.copy or "") for row in actual)


@pytest.mark.parametrize(
    ("model_type", "trims_spaces"), [(UNIGRAM, True), (BPE, False)]
)
def test_random_models_handle_tied_scores_and_unknown_characters(
    spark, tmp_path, model_type, trims_spaces
):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aaabbbcc xé", k=rng.randint(0, 60))) for _ in range(300)
    ]
    texts += ["".join(rng.choices("abc", k=3000)), "a▁b"]
    assert_matches_sentencepiece(
        spark, make_random_model(tmp_path, model_type, trims_spaces), texts
    )


def test_runs_spanning_multiple_chunks_match_sentencepiece(spark):
    runs = ["=" * size for size in (700, 701, 702, 1402, 2100)] + [
        "-=" * 900,
        " " * 1500,
        "é" * 800,
    ]
    texts = [*runs, generate_text(3, 300).replace(" ", ""), "short words"]
    assert_matches_sentencepiece(spark, piece_model_path(), texts, stretch=701)


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_pieces_span_chunk_boundaries_at_every_offset(spark, tmp_path, model_type):
    rng = random.Random(4)
    texts = ["".join(rng.choices("aaabbc", k=size)) for size in [*range(1, 21)] * 2]
    assert_matches_sentencepiece(
        spark, make_random_model(tmp_path, model_type), texts, stretch=7
    )


def test_token_id_join_spreads_hot_key_across_partitions(spark, shuffled_joins):
    ids = {"=" * 80: [1, 1], "rare": [2]}
    rows = [(7, "rare"), *((doc_id, "=" * 80) for doc_id in range(-1000, 1000))]
    entries = make_dataframe(
        spark,
        [("=" * 80, 2000, [1, 1]), ("rare", 1, [2])],
        "word string, n long, ids array<int>",
    )
    lexicon = entries.select(word_key("word").alias("key"), "n", "ids")
    joined_df = join_token_ids(
        make_dataframe(spark, rows, "owner long, word string").select("owner", "word"),
        lexicon,
    )
    assert sorted(joined_df.collect()) == sorted(
        (doc_id, word, ids[word]) for doc_id, word in rows
    )
    assert largest_partition_fraction(joined_df) < 0.8


def test_decode_handles_null_control_and_invalid_ids(spark):
    model = load_piece_model(piece_model_path())
    hello_id, incomplete_utf8_id = 22557, 3 + 0xC3
    id_lists = [
        None,
        [],
        [1, hello_id, 2],
        [hello_id, None, 99_999, -1],
        [incomplete_utf8_id],
    ]
    decoded = (
        make_dataframe(spark, [(ids,) for ids in id_lists], "ids array<int>")
        .select(decode_pieces("ids", model))
        .collect()
    )
    assert [row[0] for row in decoded] == ["", "", "Hello", "Hello" + " ⁇ " * 3, "�"]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_text(spark, texts):
    assert_matches_sentencepiece(spark, piece_model_path(), texts)


def test_rejects_unsupported_model_type(tmp_path):
    with pytest.raises(InputError):
        load_piece_model(make_random_model(tmp_path, WORD))
