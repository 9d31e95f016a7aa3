"""Encoders backed by a trained model. Their dependencies are imported only on the executors.

Both use a GPU when available. If `spark.task.resource.gpu.amount` is set, they use the GPU that
Spark assigned to the task. Outputs are float32 regardless of the inference precision.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark import TaskContext

from foliovec.storage.files import Folder


@dataclass(frozen=True)
class OnnxEncoder:
    """An encoder for an ONNX model in a `folder` that executors can read. Requires `onnxruntime`.

    `pages.onnx` maps batch x 3 x `side` x `side` pixels, scaled to [0, 1] and standardised with
    `mean` and `std`, to batch x tokens x `dimension`. For text queries, `text.onnx` maps the
    `input_ids` and `attention_mask` from `tokenizer.json` to token embeddings in the same space.
    """

    folder: Folder
    side: int = 448
    mean: float = 0.5
    std: float = 0.5
    dimension: int = 128
    batch_size: int = 8

    @property
    def name(self) -> str:
        return f"onnx:{self.folder.uri}"

    def load(self) -> str:
        providers = _load_onnx_session(
            self.folder, "pages.onnx", _assigned_gpu()
        ).get_providers()
        return "cuda" if "CUDAExecutionProvider" in providers else "cpu"

    def preprocess(self, rgb: np.ndarray) -> np.ndarray:
        standardised = (resize_smooth(rgb, self.side) / 255 - self.mean) / self.std
        return standardised.transpose(2, 0, 1)

    def encode(self, inputs: Sequence[np.ndarray]) -> np.ndarray:
        session = _load_onnx_session(self.folder, "pages.onnx", _assigned_gpu())
        (input_spec,) = session.get_inputs()
        batch = np.stack(inputs).astype(
            "f2" if input_spec.type == "tensor(float16)" else "f4"
        )
        return session.run(None, {input_spec.name: batch})[0].astype(np.float32)

    def encode_text(self, texts: Sequence[str]) -> list[np.ndarray]:
        token_ids = [
            encoding.ids
            for encoding in _load_tokenizer(self.folder).encode_batch(list(texts))
        ]
        lengths = np.array([len(row) for row in token_ids])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        padded_ids = np.zeros(mask.shape, np.int64)
        padded_ids[mask] = np.concatenate(token_ids)
        inputs = {"input_ids": padded_ids, "attention_mask": mask.astype(np.int64)}
        session = _load_onnx_session(self.folder, "text.onnx", _assigned_gpu())
        embeddings = session.run(
            None, {arg.name: inputs[arg.name] for arg in session.get_inputs()}
        )[0]
        return [
            vectors[token_mask].astype(np.float32)
            for vectors, token_mask in zip(embeddings, mask, strict=True)
        ]


@dataclass(frozen=True)
class TransformersEncoder:
    """A late-interaction page retriever from the `transformers` library. Requires PyTorch.

    `checkpoint` is the name or path of a model that outputs per-token `embeddings`.
    """

    checkpoint: str
    dimension: int = 128
    batch_size: int = 4

    @property
    def name(self) -> str:
        return self.checkpoint

    def load(self) -> str:
        return _load_pretrained(self.checkpoint, _assigned_gpu())[0].device.type

    def preprocess(self, rgb: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rgb)

    def encode(self, inputs: Sequence[np.ndarray]) -> list[np.ndarray]:
        return self._run(images=list(inputs), input_data_format="channels_last")

    def encode_text(self, texts: Sequence[str]) -> list[np.ndarray]:
        return self._run(text=list(texts))

    def _run(self, **processor_kwargs) -> list[np.ndarray]:
        import torch

        model, processor = _load_pretrained(self.checkpoint, _assigned_gpu())
        batch = processor(**processor_kwargs, return_tensors="pt").to(model.device)
        with torch.inference_mode():
            embeddings = model(**batch).embeddings.float().cpu().numpy()
        mask = batch["attention_mask"].cpu().numpy().astype(bool)
        return [
            vectors[token_mask]
            for vectors, token_mask in zip(embeddings, mask, strict=True)
        ]


def resize_smooth(rgb: np.ndarray, side: int) -> np.ndarray:
    """Resize a page to side x side by area averaging, so thin strokes are not lost."""
    for axis in (0, 1):
        starts = np.arange(side) * rgb.shape[axis] // side
        counts = np.maximum(np.diff(starts, append=rgb.shape[axis]), 1).astype(
            np.float32
        )
        sums = np.add.reduceat(rgb, starts, axis=axis, dtype=np.float32)
        rgb = sums / np.expand_dims(counts, (1 - axis, 2))
    return rgb


def _assigned_gpu() -> int:
    task_context = TaskContext.get()
    gpus = task_context.resources().get("gpu") if task_context else None
    return int(gpus.addresses[0]) if gpus else 0


def _read_model_file(folder: Folder, name: str) -> bytes:
    if (content := folder.read(name)) is None:
        raise FileNotFoundError(f"{folder.uri}/{name}")
    return content


@lru_cache(maxsize=2)
def _load_onnx_session(folder: Folder, name: str, gpu: int):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = (
        task_context.cpus() if (task_context := TaskContext.get()) else 0
    )
    providers = ["CPUExecutionProvider"]
    if "CUDAExecutionProvider" in onnxruntime.get_available_providers():
        providers.insert(0, ("CUDAExecutionProvider", {"device_id": gpu}))
    return onnxruntime.InferenceSession(
        _read_model_file(folder, name), options, providers=providers
    )


@lru_cache(maxsize=1)
def _load_tokenizer(folder: Folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(_read_model_file(folder, "tokenizer.json"))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@lru_cache(maxsize=1)
def _load_pretrained(checkpoint: str, gpu: int):
    import torch
    from transformers import AutoModelForPreTraining, AutoProcessor

    use_cuda = torch.cuda.is_available()
    dtype = torch.bfloat16 if use_cuda else torch.float32
    model = AutoModelForPreTraining.from_pretrained(checkpoint, dtype=dtype)
    model = model.to(f"cuda:{gpu}" if use_cuda else "cpu").eval()
    return model, AutoProcessor.from_pretrained(checkpoint)
