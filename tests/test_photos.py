"""Formats the built-in decoders do not support: JPEG, TIFF, WebP, and non-scanned PDFs."""

import hashlib
import struct
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameReader

from foliovec.media.rasters import UnreadableMediaError
from foliovec.media.toolkit import Toolkit
from foliovec.operators.photos import decode_photos
from foliovec.plans.pages import decode_photo_formats, render_pdf_pages
from tests.brute_force import pages_of
from tests.files import pdf, random_image, png
from tests.helpers import at, index_by_key, append_table_file, make_df, load, values


def encode_image(spark, pixels, image_format):
    jvm = spark._jvm
    image = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(png(pixels))
    )
    output = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(image, image_format, output)
    return bytes(output.toByteArray())


def cmyk_tiff(pixels):
    height, width, _ = pixels.shape
    # Width, height, bits, compression, colour model, data offset, samples, rows, data size.
    tags = {
        256: width,
        257: height,
        258: 8,
        259: 1,
        262: 5,
        273: 16,
        277: 4,
        278: height,
    }
    tags[279] = pixels.size
    entries = (
        struct.pack("<HHII", tag, 3, 4 if tag == 258 else 1, v)
        for tag, v in tags.items()
    )
    header = b"II*\0" + struct.pack("<I4H", 16 + pixels.size, 8, 8, 8, 8)
    return (
        header
        + pixels.tobytes()
        + struct.pack("<H", len(tags))
        + b"".join(entries)
        + bytes(4)
    )


def test_decodes_supported_formats_and_rejects_invalid_files(spark):
    def decode_webp(content):
        if content[8:12] != b"WEBP":
            raise UnreadableMediaError("not WebP")
        return np.uint8([[[1, 2, 3]]])

    orange = np.full((16, 24, 3), (240, 130, 20), np.uint8)
    cmyk_pixels = np.uint8(
        [[[0, 0, 0, 0], [255, 0, 0, 0], [0, 255, 255, 0], [0, 0, 0, 255]]]
    )
    files = {
        "jpeg": encode_image(spark, orange, "jpeg"),
        "tiff": encode_image(spark, random_image(1), "tiff"),
        "grey": encode_image(spark, random_image(2, channels=1), "tiff"),
        "cmyk": cmyk_tiff(cmyk_pixels),
        "webp": b"RIFF\0\0\0\0WEBP",
        # Intentionally invalid inputs.
        "cut jpeg": encode_image(spark, random_image(3, 40, 40), "jpeg")[:-200],
        "cut png": png(random_image(4))[:-5],
        "junk": b"<html>",
        "empty": b"",
        "null": None,
    }
    rows = [(key, *file) for key, file in enumerate(files.items())]
    input_df = make_df(spark, "key bigint, kind string, content binary", rows)
    decoded = index_by_key(
        decode_photos(input_df, "key", Toolkit(decoder=decode_webp)), "kind"
    )
    rejected = {kind for kind, row in decoded.items() if row["error"]}
    assert rejected == {"cut jpeg", "cut png", "junk", "empty", "null"}
    assert (decoded["jpeg"]["width"], decoded["jpeg"]["height"]) == (24, 16)
    assert np.allclose(list(decoded["jpeg"]["rgb"]), orange.ravel(), atol=3)
    assert decoded["tiff"]["rgb"] == random_image(1).tobytes()
    assert decoded["grey"]["rgb"] == random_image(2, channels=1).repeat(3).tobytes()
    assert list(decoded["cmyk"]["rgb"]) == [
        255,
        255,
        255,
        0,
        255,
        255,
        255,
        0,
        0,
        0,
        0,
        0,
    ]
    assert list(decoded["webp"]["rgb"]) == [1, 2, 3]


@pytest.mark.usefixtures("as_if_large")
def test_photos_are_listed_in_batches_and_duplicates_are_decoded_once(
    spark, monkeypatch
):
    def spy_load(reader, path):
        folder = Path(path.removeprefix("file:"))
        keys_by_folder[folder] = sorted(
            int(file.name) for file in folder.glob("[0-9]*")
        )
        return original_load(reader, path)

    keys_by_folder = {}
    original_load = DataFrameReader.load
    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    rows = [(key, encode_image(spark, random_image(key), "tiff")) for key in range(24)]
    rows += [(24, png(random_image(24))), *rows[:3]]
    input_df = make_df(spark, "key bigint, content binary", rows)
    decoded = decode_photos(input_df, "key", photos_per_folder=8)
    assert values(decoded, "key", "rgb") == [
        (key, random_image(key).tobytes()) for key in range(25)
    ]
    assert sorted(key for keys in keys_by_folder.values() for key in keys) == list(
        range(24)
    )
    assert len(keys_by_folder) == 3 and max(map(len, keys_by_folder.values())) < 16
    assert not any(folder.exists() for folder in keys_by_folder)


def test_non_scanned_pdfs_use_custom_renderer(spark, tmp_path):
    def fake_render(content, dpi):
        if b"/Font" not in content:
            raise UnreadableMediaError("nothing to draw")
        return [np.zeros((dpi, number, 3), np.uint8) for number in range(1, 31)]

    text_pdf = pdf([random_image(0)] * 30).replace(
        b"/Resources <<", b"/Resources << /Font << >>"
    )
    rows = [
        (n, at(0), "main", "pdf", "a.pdf", None, None, c)
        for n, c in enumerate([text_pdf, b"x"])
    ]
    append_table_file(tmp_path, "uploads", rows)
    rendered = render_pdf_pages(spark, str(tmp_path), Toolkit(renderer=fake_render))
    expected = [(0, number, number, 200) for number in range(1, 31)]
    assert values(rendered, "upload_id", "page_number", "width", "height") == expected


def test_cmyk_jpeg_is_decoded_by_java_or_fallback_decoder(spark, tmp_path):
    jvm = spark._jvm
    output = jvm.java.io.ByteArrayOutputStream()
    image_io = jvm.javax.imageio.ImageIO
    cmyk_raster = jvm.java.awt.image.Raster.createInterleavedRaster(0, 8, 8, 4, None)
    writer = jvm.com.google.common.collect.Iterators.get(
        image_io.getImageWritersBySuffix("jpg"), 0
    )
    writer.setOutput(stream := image_io.createImageOutputStream(output))
    writer.write(jvm.javax.imageio.IIOImage(cmyk_raster, None, None))
    stream.close()
    upload = (
        1,
        at(0),
        "main",
        "image",
        "a.jpg",
        None,
        None,
        bytes(output.toByteArray()),
    )
    append_table_file(tmp_path, "uploads", [upload])
    toolkit = Toolkit(decoder=lambda content: np.zeros((8, 8, 3), np.uint8))
    decoded = decode_photo_formats(spark, str(tmp_path), toolkit)
    black_sha256 = hashlib.sha256(bytes(8 * 8 * 3)).hexdigest()
    assert values(decoded, "image_format", "width", "rgb_sha256") == [
        ("jpeg", 8, black_sha256)
    ]
