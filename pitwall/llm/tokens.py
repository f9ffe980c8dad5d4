"""Token counts and token pieces of whole texts, by a public tokenizer's file.

Long texts are cut where white space follows a word. Byte-level and word
tokenizers never form a token across such a boundary, so the parts have the ids of
the whole text, and no text reaches a tokenizer in one very large call.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.texts import per_text

#: Texts are cut at the first safe boundary after this many characters.
PART = 50_000
# Some separators are white space to one library and not to another, so none of them ends a word here.
_BOUNDARY = re.compile(r"[^\s\x1c-\x1f](?=[ \n])")
#: How byte-level tokenizers split a text into words before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def parts_of(text: str) -> list[str]:
    """A text cut at safe boundaries into parts of about PART characters; a longer run without one stays whole."""
    cuts = [0]
    while (found := _BOUNDARY.search(text, cuts[-1] + PART)) is not None:
        cuts.append(found.end())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def _merge_ranks(settings: dict) -> dict[bytes, int] | None:
    """The bytes of each token with its id, if the file is a plain byte-level one whose ids follow its merges."""
    model, splitter = settings["model"], settings["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter.get("add_prefix_space")
    if not plain or settings["normalizer"]:
        return None
    merges = [merge if isinstance(merge, str) else " ".join(merge) for merge in model["merges"]]
    if any(model["vocab"].get(merge.replace(" ", "")) != 256 + at for at, merge in enumerate(merges)):
        return None
    # Printable characters stand for their own byte, those from 256 on for the others in order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + at): byte for at, byte in enumerate(others)}
    special = {token["content"] for token in settings["added_tokens"]}
    return {bytes(byte_of[c] for c in token): number for token, number in model["vocab"].items() if token not in special}


class JsonEncoder:
    """Ids as the ``tokenizers`` library gives them, special strings in texts handled as is its default.

    For plain byte-level files, ``tiktoken`` applies the same merges several times
    faster. It gets the texts on which both surely agree: those of Latin characters
    without a special string.
    """

    def __init__(self, content: bytes):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(content.decode())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(content)
        self._special = [token["content"] for token in settings["added_tokens"]]
        ranks = _merge_ranks(settings)
        self._fast = ranks and Encoding("merges", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _is_latin(self, text: str) -> bool:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return False
        return not any(special in text for special in self._special)

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """The ids of each text; null counts as empty."""
        found = []
        for text in texts:
            parts = parts_of(text or "")
            if self._fast and self._is_latin(text or ""):
                ids = [self._fast.encode_ordinary(part) for part in parts]
            else:
                ids = [encoded.ids for encoded in self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
            found.append(ids[0] if len(ids) == 1 else [*chain.from_iterable(ids)])
        return found


class PieceEncoder:
    """Ids by the ``sentencepiece`` library, which takes whole texts."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=content)

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        return self._processor.encode([text or "" for text in texts], num_threads=1)


@lru_cache(maxsize=2)
def _encoder(suffix: str, content: bytes) -> JsonEncoder | PieceEncoder:
    return PieceEncoder(content) if suffix == ".model" else JsonEncoder(content)


def _lengths(suffix: str, content: bytes, texts: list[str | None]) -> pa.Array:
    return pa.array([len(ids) for ids in _encoder(suffix, content).encode(texts)], pa.int64())


def token_count(text: Column | str, tokenizer: str) -> Column:
    """Number of tokens of each whole text; null and empty texts have none.

    ``tokenizer`` is a ``.json`` file of the tokenizers library or a ``.model``
    file of sentencepiece. It is read where this is called and sent to the tasks.
    """
    path = Path(tokenizer)
    return per_text(partial(_lengths, path.suffix, path.read_bytes()), "long")(text)


def _cut(suffix: str, content: bytes, capacity: int, end_id: int, texts: list[str | None]) -> pa.Array:
    piece, start, length, parts, offsets = [], [], [], [], [0]
    for ids in _encoder(suffix, content).encode(texts):
        ids = np.array([*ids, end_id], "<u4")
        total = len(ids)
        cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
        piece += range(len(cuts) - 1)
        start += cuts[:-1]
        length += [b - a for a, b in zip(cuts, cuts[1:])]
        parts += [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        offsets.append(len(parts))
    columns = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(parts, pa.binary())]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"]))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut into pieces of at most ``capacity``.

    Only longer documents are cut; all their pieces but the first are full. Returns
    ``key``, ``piece`` (from 0), ``start`` (the ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit numbers). A null or empty text is one piece of
    ``end_id`` alone; a repeated row gives its pieces again.
    """
    path = Path(tokenizer)
    cut = per_text(partial(_cut, path.suffix, path.read_bytes(), capacity, end_id), "array<struct<piece:int,start:long,length:long,ids:binary>>")
    return docs.select(key, cut(text).alias("pieces")).select(key, F.inline("pieces"))
