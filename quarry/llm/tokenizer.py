"""Tokenizer files of three libraries behind one function from texts to arrays of token ids.

The driver reads the file once and broadcasts its content (a few megabytes, fixed by the
vocabulary), so executors need the library but no copy of the file.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
from collections.abc import Callable
from importlib import metadata

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: How byte-level BPE vocabularies of this family split a text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LIBRARIES = {".json": "tokenizers", ".tiktoken": "tiktoken", ".model": "sentencepiece"}

Encode = Callable[[list[str]], list[np.ndarray]]


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file. Its ``version`` changes with the file's content and with the
    library that reads it, so counts of different tokenizers are never mixed up."""
    kind = os.path.splitext(path)[1]
    if kind not in _LIBRARIES:
        raise ValueError(f"{path}: expected one of {', '.join(_LIBRARIES)}")
    with open(path, "rb") as f:
        content = f.read()
    version = hashlib.sha256(content + f"{kind} {metadata.version(_LIBRARIES[kind])}".encode()).hexdigest()[:32]
    return spark.sparkContext.broadcast({"kind": kind, "content": content, "version": version})


def encoder(shared: Broadcast) -> Encode:
    """The encoding function of a shared tokenizer: no begin, end or added tokens, no truncation.
    It is built once in each Python worker and kept in the worker's copy of the broadcast."""
    value = shared.value
    if "encode" not in value:
        value["encode"] = _BUILD[value["kind"]](value["content"])
    return value["encode"]


def _with_tokenizers(content: bytes) -> Encode:
    """Ids as the ``tokenizers`` library gives them, special strings in a text included. For a
    plain byte-level BPE, ``tiktoken`` gives the same ids several times faster."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    exact = Tokenizer.from_str(content.decode())
    exact.no_truncation()
    exact.no_padding()

    def slow(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in exact.encode_batch(texts, add_special_tokens=False)]

    ranks, special = _byte_level_ranks(json.loads(content))
    return _with_ranks(ranks, special, slow) if ranks else slow


def _byte_level_ranks(config: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings and ids of a byte-level BPE whose merges are in the order of their ids;
    empty for any other tokenizer."""
    model, split = config["model"], config["pre_tokenizer"] or {}
    plain = (model["type"] == "BPE" and not config["normalizer"] and split.get("type") == "ByteLevel"
             and not split["add_prefix_space"] and split.get("use_regex", True)
             and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
             and all(t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]) for t in config["added_tokens"]))
    if not plain:
        return {}, {}
    special = {t["content"]: t["id"] for t in config["added_tokens"]}
    # Such files write each byte as one character: printable ones as themselves, the rest from U+0100 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    chars = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(chars[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    merged = [model["vocab"][a + b] for a, b in pairs]
    return (ranks, special) if merged == sorted(merged) else ({}, {})


def _with_ranks(ranks: dict[bytes, int], special: dict[str, int], otherwise: Encode | None = None) -> Encode:
    import tiktoken

    bpe = tiktoken.Encoding("shared", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(texts: list[str]) -> list[np.ndarray]:
        out = []
        for text in texts:
            try:
                out.append(np.asarray(bpe.encode_to_numpy(text, allowed_special="all"), np.uint32))
            except BaseException as e:  # its regex engine gives up on megabytes of white space
                if otherwise is None or isinstance(e, (KeyboardInterrupt, SystemExit)):
                    raise
                out += otherwise([text])
        return out

    return encode


def _with_tiktoken(content: bytes) -> Encode:
    return _with_ranks({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}, {})


def _with_sentencepiece(content: bytes) -> Encode:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    return lambda texts: [np.array(ids, np.uint32) for ids in model.encode(texts, num_threads=1)]


_BUILD = {".json": _with_tokenizers, ".tiktoken": _with_tiktoken, ".model": _with_sentencepiece}
