"""Build small PNG, BMP, PDF, `.npy` and manifest test files from arrays."""

import io
import json
import struct
import zlib

import numpy as np

_PNG_COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def random_image(seed, height=9, width=7, channels=3):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def predict(filter_type, left, up, upper_left):
    """Return the byte value predicted by the given PNG scanline filter."""
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def png(pixels, filters=(0, 1, 2, 3, 4), palette=None):
    height, width, channels = pixels.shape
    rows = np.pad(pixels.reshape(height, -1), ((1, 0), (channels, 0))).tolist()
    data = bytearray()
    for y in range(height):
        filter_type = filters[y % len(filters)]
        prev_row = rows[y]
        row = rows[y + 1]
        data.append(filter_type)
        for x in range(channels, len(row)):
            predicted = predict(
                filter_type, row[x - channels], prev_row[x], prev_row[x - channels]
            )
            data.append((row[x] - predicted) % 256)
    color_type = 3 if palette else _PNG_COLOUR_TYPES[channels]
    compressed = zlib.compress(data)
    chunks = [
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0),
        *([b"PLTE" + palette] if palette else []),
        b"IDAT" + compressed[:5],
        b"IDAT" + compressed[5:],
        b"IEND",
    ]
    framed_chunks = (
        (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def bmp(pixels, top_down=False):
    height, width, _ = pixels.shape
    rows = pixels if top_down else pixels[::-1]
    data = b"".join(row[:, ::-1].tobytes() + bytes(-3 * width % 4) for row in rows)
    info_header = struct.pack(
        "<IiiHH24x", 40, width, -height if top_down else height, 1, 24
    )
    return b"BM" + struct.pack("<I4xI", 54 + len(data), 54) + info_header + data


def pdf(pages, damaged_page=None):
    """Build a scanned PDF from `pages`, optionally corrupting page `damaged_page` (1-based)."""
    page_refs = " ".join(f"{3 + 3 * n} 0 R" for n in range(len(pages)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        f"<< /Type /Pages /Count {len(pages)} /Kids [{page_refs}] >>".encode(),
    ]
    for page_number, pixels in enumerate(pages, 1):
        height, width, channels = pixels.shape
        width_pt = width * 72 / 200
        height_pt = height * 72 / 200
        data = zlib.compress(pixels.tobytes(), level=0)
        if page_number == damaged_page:
            data = data[:2] + bytes(len(data) - 2)
        image_entries = (
            f"/Type /XObject /Subtype /Image /Width {width} /Height {height} /BitsPerComponent 8 "
            f"/ColorSpace /Device{'RGB' if channels == 3 else 'Gray'} /Filter /FlateDecode"
        )
        page = (
            f"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 {width_pt} {height_pt}] "
            f"/Contents {3 * page_number + 1} 0 R "
            f"/Resources << /XObject << /Scan {3 * page_number + 2} 0 R >> >> >>"
        )
        content_stream = f"q {width_pt} 0 0 {height_pt} 0 0 cm /Scan Do Q".encode()
        objects += [
            page.encode(),
            _pdf_stream("", content_stream),
            _pdf_stream(image_entries, data),
        ]
    body = b"".join(b"%d 0 obj\n%b\nendobj\n" % pair for pair in enumerate(objects, 1))
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def _pdf_stream(entries, data):
    return (
        f"<< {entries} /Length {len(data)} >>\nstream\n".encode()
        + data
        + b"\nendstream"
    )


def npy(matrix, dtype="<f4"):
    buffer = io.BytesIO()
    np.save(buffer, np.asarray(matrix, dtype))
    return buffer.getvalue()


def manifest(name, page_count, **overrides):
    stats = {"min": -0.5, "max": 1, "mean": 0.125, "std": 2.5e-3}
    fields = {
        "pdf_name": name,
        "total_pages": page_count,
        "embedding_shape": [2, 128],
        "device": "cpu",
        "pages": [{"page": page, "stats": stats} for page in range(1, page_count + 1)],
    }
    return json.dumps(fields | overrides, indent=2).encode()
