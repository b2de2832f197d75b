from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, models

from signalmine.llm import queries
from signalmine.llm.packing import pack_documents
from signalmine.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER
from signalmine.llm.tokenizing import Vocabulary
from tests.llm import brute_force
from tests.llm.made_up_texts import (
    EDGE_CASE_ROWS,
    prose,
    make_texts_df,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aZ1 .,~'\n\té\u0301Σ日\xa0\x85\u2003\u3000\x1c😀",
    "  ",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, PACKING_TOKENIZER, 1)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORE_TOKENIZER])
def test_chunked_encoding_matches_full_text_encoding(spark, name):
    vocab = Vocabulary.load(spark, name, 1)

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def check_encoding(texts):
        payloads = vocab.encode(pa.array([text.encode() for text in texts])).to_pylist()
        expected = [brute_force.tokenize(name, text) for text in texts]
        assert [
            np.frombuffer(payload, "<u2").tolist() for payload in payloads
        ] == expected

    check_encoding()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORE_TOKENIZER])
def test_special_tokens_map_to_their_ids_unless_treated_as_text(spark, name):
    default_vocab, as_text_vocab = (
        Vocabulary.load(spark, name, 1, specials_as_text=flag) for flag in (False, True)
    )
    for token_id, token in (
        brute_force.tokenizer(name).get_added_tokens_decoder().items()
    ):
        text = f"a {token.content} b{token.content}\n{token.content}, c"
        ids, as_text_ids = (
            np.frombuffer(
                vocab.encode(pa.array([text.encode()]))[0].as_py(), "<u2"
            ).tolist()
            for vocab in (default_vocab, as_text_vocab)
        )
        assert ids == brute_force.tokenize(name, text) and ids.count(token_id) == 3
        assert token_id not in as_text_ids


def test_added_token_with_rstrip_is_not_split_from_trailing_space(spark, tmp_path):
    tokenizer = Tokenizer.from_str(brute_force.tokenizer(PACKING_TOKENIZER).to_str())
    tokenizer.add_special_tokens([AddedToken("<made up>", rstrip=True)])
    tokenizer.save(str(tmp_path / "added.json"))
    vocab = Vocabulary.load(spark, "added.json", 1, str(tmp_path))
    ids = np.frombuffer(
        vocab.encode(pa.array([b"a <made up> b"]))[0].as_py(), "<u2"
    ).tolist()
    assert ids == [*tokenizer.encode("a <made up> b").ids, 1]


def test_encoding_preserves_tokens_spanning_spaces_and_32_bit_ids(spark, tmp_path):
    # A synthetic vocabulary in which "e " is a single token.
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 2, "e ": 70_000}, [("e", " ")]))
    tokenizer.save(str(tmp_path / "tiny.json"))
    vocab = Vocabulary.load(spark, "tiny.json", 1, str(tmp_path))
    payload = vocab.encode(pa.array([b"ee e"]))[0].as_py()
    assert np.frombuffer(payload, "<u4").tolist() == [0, 70_000, 0, 1]


def test_every_token_is_packed_once_without_padding(spark, vocabulary):
    rows = [(i, prose(i, 1 + i * i % (90 if i % 8 == 0 else 7))) for i in range(1500)]
    rows += [(-1, prose("long", 9000)), *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(make_texts_df(spark, rows))
    packing = pack_documents(docs, vocabulary, (32, 64, 128), 4, 256, pool_tokens=6000)
    pieces = packing.pieces.collect()
    sequences = packing.sequences.collect()

    packed = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + index, token)
        for piece in pieces
        for index, token in enumerate(np.frombuffer(piece.ids, "<u2").tolist())
    )
    encoded = [
        (doc_id, brute_force.tokenize(PACKING_TOKENIZER, text)) for doc_id, text in rows
    ]
    assert packed == Counter(
        (i, len(ids), *indexed_token)
        for i, ids in encoded
        for indexed_token in enumerate(ids)
    )

    windows = defaultdict(list)
    for piece in pieces:
        windows[piece.window].append((piece.offset, piece.length))
    assert sorted(row.sequence_id for row in sequences) == list(range(len(windows)))
    for row in sequences:
        offsets, lengths = zip(*sorted(windows[row.window]))
        assert [*offsets, row.n_tokens] == list(accumulate(lengths, initial=0))
    assert {row.tier for row in sequences} == {32, 64, 128}
    assert [row.tier for row in sequences if row.n_tokens != row.tier] in ([], [32])
    assert sum(piece.length == piece.doc_tokens for piece in pieces) > 0.8 * len(rows)

    steps = defaultdict(list)
    for row in sequences:
        steps[row.step].append(row)
    full_steps = [
        step for step in steps.values() if sum(row.tier for row in step) == 4 * 256
    ]
    assert len(full_steps) >= len(steps) - 3
    imbalance_ratios = []
    for step in full_steps:
        assert len({row.tier for row in step}) == 1
        assert set(Counter(row.rank for row in step).values()) == {len(step) // 4}
        costs = np.bincount([row.rank for row in step], [row.attention for row in step])
        imbalance_ratios.append(costs.max() / costs.mean())
    assert np.mean(imbalance_ratios) < 1.03


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert [
        df.count() for df in pack_documents(make_texts_df(spark, []), vocabulary)
    ] == [0, 0]


def test_sample_documents_are_packed_without_token_loss(spark, sample_dir):
    rows = brute_force.read_table_rows(sample_dir, "documents", "doc_id", "text")
    ids_by_doc = {
        doc_id: brute_force.tokenize(PACKING_TOKENIZER, text) for doc_id, text in rows
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(queries.packed_sequences(spark, sample_dir).collect()):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == brute_force.crc(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        sum(total not in (256, 512, 1024, 2048) for total in sequence_lengths.values())
        <= 1
    )


def test_packed_ids_include_special_token(spark):
    piece = queries.packed_pieces(
        make_texts_df(spark, [(1, "a <|endoftext|> b")])
    ).first()
    assert (piece.doc_tokens, piece.ids_crc32) == (
        5,
        brute_force.crc([64, 220, 50256, 275, 1]),
    )
