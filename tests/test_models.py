"""Tests for encoders backed by a trained model, and the CLI that uses them."""

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from foliovec.cli import main
from foliovec.media.models import OnnxEncoder, resize_smooth
from foliovec.media.toolkit import Toolkit
from foliovec.operators.ingest import ingest
from foliovec.search.questions import answer_questions
from foliovec.storage.files import Folder
from tests.files import random_image, png
from tests.helpers import at, make_df, values

COLOURS = {"red": (255, 0, 0), "green": (0, 255, 0), "blue": (0, 0, 255)}


def encode_protobuf(*fields):
    """Serialize (field number, value) pairs as a protobuf message."""

    def encode_varint(n):
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    return b"".join(
        (
            encode_varint(8 * field) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(8 * field + 2) + encode_varint(len(value)) + value
        )
        for field, value in fields
    )


def single_node_model(node, input_name, input_type, *initializers):
    def encode_value_info(name, elem_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, elem_type)))))
        )

    io_fields = (11, encode_value_info(input_name, input_type)), (
        12,
        encode_value_info(b"tokens", 1),
    )
    graph = encode_protobuf(
        (1, node + encode_protobuf((2, b"tokens"))),
        (2, b"model"),
        *initializers,
        *io_fields
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 17))))


@pytest.fixture
def colour_model(spark, tmp_path):
    """Build a toy model that embeds pixel rows as RGB sums and colour names as one-hot vectors."""
    folder = Folder.at(spark, str(tmp_path / "model"))
    equation = encode_protobuf((1, b"equation"), (4, b"ncyx->nyc"), (20, 3))
    row_sum_node = encode_protobuf((1, b"pixels"), (4, b"Einsum"), (5, equation))
    folder.write("pages.onnx", single_node_model(row_sum_node, b"pixels", 1))
    embedding_table = encode_protobuf(
        (1, 4), (1, 3), (2, 1), (8, b"table"), (9, np.eye(4, 3, dtype="<f4").tobytes())
    )
    lookup_node = encode_protobuf((1, b"table"), (1, b"input_ids"), (4, b"Gather"))
    folder.write(
        "text.onnx",
        single_node_model(lookup_node, b"input_ids", 7, (5, embedding_table)),
    )
    tokenizer = Tokenizer(
        models.WordLevel({w: n for n, w in enumerate([*COLOURS, "?"])}, "?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    folder.write("tokenizer.json", tokenizer.to_str().encode())
    return OnnxEncoder(folder, side=4, mean=0, std=1, dimension=3, batch_size=2)


def test_text_queries_retrieve_matching_pages(spark, store, colour_model):
    uploads = [
        (
            n,
            at(0),
            "main",
            "image",
            "a.png",
            None,
            name,
            png(np.full((9, 5, 3), rgb, np.uint8)),
        )
        for n, (name, rgb) in enumerate(COLOURS.items())
    ]
    ingest(store, make_df(spark, "uploads", uploads), Toolkit(encoder=colour_model))
    assert set(values(store.points(), "tokens_per_page", "embedding_dimension")) == {
        (4, 3)
    }

    questions = ["blue", "which page is red", "something green", "", None]
    questions_df = make_df(
        spark, "query_id bigint, question string", list(enumerate(questions))
    )
    hits_df = answer_questions(
        questions_df.coalesce(1), colour_model, store.points(), depth=1
    )
    assert values(hits_df, "query_id", "document_id") == [
        (0, "blue"),
        (1, "red"),
        (2, "green"),
    ]


def test_encode_text_excludes_padding_tokens(colour_model):
    assert [
        len(tokens) for tokens in colour_model.encode_text(["red", "a b c", ""])
    ] == [1, 3, 0]


def test_resize_smooth_averages_when_downsampling_and_repeats_when_upsampling():
    page = random_image(0, 8, 2)
    expected = page.reshape(4, 2, 2, 3).mean(axis=1).repeat(2, axis=1)
    assert np.allclose(resize_smooth(page, 4), expected)
