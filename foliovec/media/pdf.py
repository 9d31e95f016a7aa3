"""PDF renderers: `renderer(content, dpi)` returns a sequence of page images.

Pages are rendered lazily, so a task that processes a few pages of a large file does not
have to render the whole document.
"""

import re
from collections.abc import Sequence
from functools import cache
from importlib.util import find_spec

import numpy as np

from foliovec.media.compression import inflate
from foliovec.media.rasters import CodecRequiredError, UnreadableMediaError

_STREAM_START_PATTERN = re.compile(rb">>\s*stream\r?\n")
_PAGE_PATTERN = re.compile(rb"/Type\s*/Page\b")
_IMAGE_PATTERN = re.compile(rb"/Subtype\s*/Image\b")
_UNSUPPORTED_FEATURE_PATTERN = re.compile(
    rb"/(Font|ObjStm|Annots|Encrypt|CropBox|UserUnit|S?Mask|Decode|DCTDecode|JPXDecode|JBIG2"
    rb"|CCITTFax|Rotate\s+-?[1-9]|BitsPerComponent\s+[^8\s]|(Width|Height|Length)\s+\d+\s+\d+\s+R)"
)
_NUMERIC_FIELD_PATTERN = re.compile(rb"/(Width|Height|Length)\s+(\d{1,18})")
_MEDIA_BOX_PATTERN = re.compile(
    rb"/MediaBox\s*\[\s*0\s+0\s+(\d*\.?\d+)\s+(\d*\.?\d+)\s*\]"
)
_POINTS_PER_INCH = 72
_CHANNELS = {b"/DeviceRGB": 3, b"/DeviceGray": 1}


def render_pdf(content: bytes, dpi: int) -> Sequence[np.ndarray]:
    """Render a PDF with Poppler if installed; otherwise only plain scanned PDFs are supported."""
    return (PopplerPdfRenderer if _has_poppler() else ScannedPdfRenderer)(content, dpi)


@cache
def _has_poppler() -> bool:
    return find_spec("pdf2image") is not None


class ScannedPdfRenderer(Sequence):
    """Extract pages from a scanned PDF with one full-page, Flate-compressed 8-bit image per page.

    Pages must be unrotated and scanned at the requested `dpi`, so the image can be used as is.
    All other PDFs are rejected; use `PopplerPdfRenderer` for those.
    """

    def __init__(self, content: bytes, dpi: int = 200):
        if not content.startswith(b"%PDF-") or not content[-8:].rstrip().endswith(
            b"%%EOF"
        ):
            raise UnreadableMediaError("not a complete PDF")
        self._images, media_boxes = [], []
        page_count, offset, needs_poppler = 0, 0, False
        while stream := _STREAM_START_PATTERN.search(content, offset):
            objects = content[offset : stream.start()]
            page_count += len(_PAGE_PATTERN.findall(objects))
            needs_poppler |= bool(_UNSUPPORTED_FEATURE_PATTERN.search(objects))
            media_boxes += _MEDIA_BOX_PATTERN.findall(objects)
            header = objects.rpartition(b" obj")[2]
            fields = {
                name: int(value)
                for name, value in _NUMERIC_FIELD_PATTERN.findall(header)
            }
            offset = stream.end() + fields.get(b"Length", 0)
            if _IMAGE_PATTERN.search(header):
                channels = sum(
                    count
                    for color_space, count in _CHANNELS.items()
                    if color_space in header
                )
                shape = (fields.get(b"Height", 0), fields.get(b"Width", 0), channels)
                needs_poppler |= not channels or b"/FlateDecode" not in header
                self._images.append((shape, memoryview(content)[stream.end() : offset]))
        page_count += len(_PAGE_PATTERN.findall(content, offset))
        needs_poppler |= bool(_UNSUPPORTED_FEATURE_PATTERN.search(content, offset))
        media_boxes += _MEDIA_BOX_PATTERN.findall(content, offset)
        if (
            page_count != len(self._images)
            or needs_poppler
            or not self._fill(media_boxes, dpi)
        ):
            raise CodecRequiredError(
                "not a plain scan, so rendering it needs pdf2image and Poppler"
            )
        if not self._images:
            raise UnreadableMediaError("the PDF has no pages")

    def __len__(self) -> int:
        return len(self._images)

    def __getitem__(self, index: int) -> np.ndarray:
        (height, width, channels), data = self._images[index]
        return inflate(data, height * width * channels).reshape(height, width, channels)

    def _fill(self, media_boxes: list[tuple[bytes, bytes]], dpi: int) -> bool:
        """Check that every image matches its page's MediaBox size. One box may apply to all pages."""
        media_boxes = media_boxes * len(self) if len(media_boxes) == 1 else media_boxes
        return len(media_boxes) == len(self) and all(
            abs(float(points) * dpi / _POINTS_PER_INCH - pixels) < 1
            for box, ((height, width, _), _) in zip(
                media_boxes, self._images, strict=True
            )
            for points, pixels in zip(box, (width, height), strict=True)
        )


class PopplerPdfRenderer(Sequence):
    """Render the pages of any PDF with Poppler. Requires `pdf2image` on the executors."""

    _PAGES_PER_CALL = 8

    def __init__(self, content: bytes, dpi: int):
        import pdf2image

        try:
            self._count = int(pdf2image.pdfinfo_from_bytes(content)["Pages"])
        except pdf2image.exceptions.PDFInfoNotInstalledError as error:
            raise ImportError("Poppler is not installed") from error
        except pdf2image.exceptions.PDFPageCountError as error:
            raise UnreadableMediaError(
                f"Poppler cannot open the PDF: {error}"
            ) from error
        self._convert = pdf2image.convert_from_bytes
        self._content, self._dpi = content, dpi
        self._drawn = {}

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> np.ndarray:
        index = range(self._count)[index]
        if index not in self._drawn:
            last_page = min(index + self._PAGES_PER_CALL, self._count)
            pages = self._convert(
                self._content, self._dpi, first_page=index + 1, last_page=last_page
            )
            self._drawn = dict(enumerate(pages, index))
        if index not in self._drawn:
            raise UnreadableMediaError(f"Poppler cannot draw page {index + 1}")
        return np.asarray(self._drawn[index])
