"""Tests for the built-in decoders, renderer and encoder. These run without Spark."""

import sys
import types
import zlib
from contextlib import suppress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from foliovec.media.compression import inflate
from foliovec.media.encoders import PatchEncoder
from foliovec.media.images import decode_image, decode_lossless
from foliovec.media.pdf import PopplerPdfRenderer, ScannedPdfRenderer, render_pdf
from foliovec.media.rasters import CodecRequiredError, UnreadableMediaError, to_rgb
from tests import brute_force
from tests.files import bmp, pdf, random_image, png

SIDE_LENGTHS = st.integers(1, 12)


def image_arrays(*channels):
    return arrays(
        np.uint8, st.tuples(SIDE_LENGTHS, SIDE_LENGTHS, st.sampled_from(channels))
    )


@settings(deadline=None, database=None)
@given(image_arrays(1, 2, 3, 4), st.lists(st.integers(0, 4), min_size=1))
def test_png_round_trip(pixels, filters):
    assert np.array_equal(decode_lossless(png(pixels, filters)), pixels)


@pytest.mark.parametrize("kind", range(5))
def test_each_png_filter_round_trips_random_pixels(kind):
    pixels = random_image(kind, 40, 23, 4)
    assert np.array_equal(decode_lossless(png(pixels, [kind])), pixels)


@settings(deadline=None, database=None)
@given(image_arrays(3), st.booleans())
def test_bmp_round_trip(pixels, top_down):
    assert np.array_equal(decode_lossless(bmp(pixels, top_down)), pixels)


@settings(deadline=None, database=None)
@given(st.lists(image_arrays(1, 3), min_size=1, max_size=4))
def test_scanned_pdf_round_trip(pages):
    assert [page.tolist() for page in ScannedPdfRenderer(pdf(pages))] == [
        p.tolist() for p in pages
    ]


def test_pdf_syntax_in_pixel_data_is_not_parsed():
    pdf_syntax = b"9 0 obj << /Type /Page /Subtype /Image /Width 1 /Height 1 /Length 1 >>\nstream\n"
    page = np.frombuffer(pdf_syntax, np.uint8).reshape(1, -1, 1)
    assert [rendered.tobytes() for rendered in ScannedPdfRenderer(pdf([page]))] == [
        pdf_syntax
    ]


@pytest.mark.parametrize(
    "content", [png(random_image(0)), bmp(random_image(0))], ids=["png", "bmp"]
)
def test_image_truncated_at_any_offset_is_unreadable(content):
    for length in range(len(content)):
        with pytest.raises(UnreadableMediaError):
            decode_lossless(content[:length])


@pytest.mark.parametrize(
    "content",
    [
        pytest.param(pdf([]), id="no pages"),
        pytest.param(pdf([random_image(0)])[:-3], id="cut off"),
        pytest.param(pdf([random_image(0)] * 2, damaged_page=2), id="damaged page"),
        pytest.param(
            pdf([random_image(0)]).replace(b"/Height 9", b"/Height 8"), id="wrong size"
        ),
        pytest.param(
            pdf([random_image(0)] * 2).replace(b"/Image", b"/Form ", 1), id="drawn page"
        ),
    ],
)
def test_invalid_scanned_pdf_is_unreadable(content):
    with pytest.raises(UnreadableMediaError):
        list(ScannedPdfRenderer(content))


def test_to_rgb_drops_alpha_without_blending():
    assert to_rgb(np.uint8([[[10, 20, 30, 0]]])).tolist() == [[[10, 20, 30]]]
    assert to_rgb(np.uint8([[[10, 0]]])).tolist() == [[[10, 10, 10]]]
    assert to_rgb(np.uint8([[7, 8]])).tolist() == [[[7, 7, 7], [8, 8, 8]]]


@settings(deadline=None, database=None)
@given(st.lists(image_arrays(3), min_size=1, max_size=5))
def test_patch_encoder_matches_reference_for_any_batch(pages):
    encoder = PatchEncoder()
    matrices = encoder.encode([encoder.preprocess(page) for page in pages])
    assert np.array_equal(matrices, [brute_force.encode_page(page) for page in pages])


def test_missing_codec_error_names_required_library(monkeypatch):
    for module in ("PIL", "pdf2image"):
        monkeypatch.setitem(sys.modules, module, None)
    with pytest.raises(CodecRequiredError, match="Pillow"):
        decode_image(b"\xff\xd8\xff\xe0")
    with pytest.raises(CodecRequiredError, match="Poppler"):
        render_pdf(
            pdf([random_image(0)]).replace(
                b"/Resources <<", b"/Resources << /Font << >>"
            ),
            200,
        )


def test_poppler_renders_only_requested_pages(monkeypatch):
    calls = []

    def fake_convert(content, dpi, first_page, last_page):
        calls.append((dpi, first_page, last_page))
        return [
            random_image(page_number)
            for page_number in range(first_page, last_page + 1)
        ]

    fake_pdf2image = types.SimpleNamespace(
        pdfinfo_from_bytes=lambda content: {"Pages": 30},
        convert_from_bytes=fake_convert,
    )
    monkeypatch.setitem(sys.modules, "pdf2image", fake_pdf2image)
    pages = PopplerPdfRenderer(b"", 200)
    assert all(
        np.array_equal(pages[index], random_image(index + 1))
        for index in range(20, len(pages))
    )
    assert calls == [(200, 21, 28), (200, 29, 30)]


SCANNED_PDF = pdf([random_image(0)])


@pytest.mark.parametrize(
    ("content", "dpi"),
    [
        pytest.param(
            SCANNED_PDF.replace(b"/MediaBox", b"/Rotate 90 /MediaBox"),
            200,
            id="rotated",
        ),
        pytest.param(
            SCANNED_PDF.replace(b"[0 0 2.52", b"[0 0 612"), 200, id="other page size"
        ),
        pytest.param(SCANNED_PDF, 300, id="other resolution"),
        pytest.param(
            SCANNED_PDF.replace(b"/Length 200", b"/Length 9 0 R"),
            200,
            id="indirect length",
        ),
        pytest.param(
            SCANNED_PDF.replace(b"Component 8", b"Component 1"),
            200,
            id="one bit per pixel",
        ),
    ],
)
def test_unsupported_scanned_pdf_requires_external_renderer(content, dpi):
    with pytest.raises(CodecRequiredError):
        ScannedPdfRenderer(content, dpi)


def test_poppler_is_preferred_when_installed(monkeypatch):
    fake_pdf2image = types.SimpleNamespace(
        pdfinfo_from_bytes=lambda _: {"Pages": 1}, convert_from_bytes=None
    )
    monkeypatch.setitem(sys.modules, "pdf2image", fake_pdf2image)
    monkeypatch.setattr("foliovec.media.pdf._has_poppler", lambda: True)
    assert isinstance(render_pdf(SCANNED_PDF, 200), PopplerPdfRenderer)


def test_inflate_rejects_declared_size_only_above_max_compression_ratio():
    size = 20_000_000
    assert len(inflate(compressed := zlib.compress(bytes(size), 9), size)) == size
    with pytest.raises(UnreadableMediaError, match="impossible"):
        inflate(compressed, 2 * size)


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.sampled_from([SCANNED_PDF, png(random_image(0)), bmp(random_image(0))]),
    st.data(),
)
def test_corrupt_file_raises_only_unreadable_media_error(content, data):
    offset = data.draw(st.integers(0, len(content)))
    patch = data.draw(
        st.binary(max_size=4) | st.sampled_from([b"0", b"9" * 30, b"-", b"\xff" * 4])
    )
    corrupted = (
        content[:offset] + patch + content[offset + data.draw(st.integers(0, 4)) :]
    )
    with suppress(UnreadableMediaError):
        for page in (
            ScannedPdfRenderer(corrupted)
            if content is SCANNED_PDF
            else [decode_lossless(corrupted)]
        ):
            to_rgb(page)
