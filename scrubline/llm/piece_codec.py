"""Encode texts to SentencePiece ids and back.

For merge-type vocabularies: the characters of a word start as symbols, an
agenda holds every adjacent pair that the vocabulary knows as one piece, and
the pair with the best score (the leftmost of equals) is merged until none is
left. Characters outside the vocabulary become bytes. The result equals the
sentencepiece library's for vocabularies without a normalizer.

Defined results: a NULL text counts as empty and has only the begin and end
ids. Repeated rows get equal results.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.word_ids import WordIds

SPACE = "▁"
RESULT = "ids binary, decoded string"
DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class PieceCodec:
    def __init__(self, path: str):
        import sentencepiece

        self.library = library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = len(library)
        special = lambda i: library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)
        self.piece_ids = {library.id_to_piece(i): i for i in range(size) if not special(i)}
        by_score = sorted(self.piece_ids.items(), key=lambda x: (-library.get_score(x[1]), x[1]))
        self.rank = {piece: rank for rank, (piece, _) in enumerate(by_score)}
        self.byte_ids = {i: library.piece_to_id(f"<0x{i:02X}>") for i in range(256)}
        inner = [p for p in self.piece_ids if SPACE in p.lstrip(SPACE) or ("\n" in p and p != "\n")]
        if inner or library.normalize(" a　 ﬁ") != "▁a　▁ﬁ".replace("▁a", "▁▁a"):
            raise ValueError("only vocabularies with pieces of one word and without a normalizer are supported")
        self.words = WordIds(self.merge)
        self.begin = library.bos_id().to_bytes(4, "little")
        self.end = library.eos_id().to_bytes(4, "little")

    def merge(self, word: str) -> list[int]:
        """Ids of one escaped word by best-scored merges."""
        whole = self.piece_ids.get(word)
        if whole is not None and len(word) == 1:
            return [whole]
        rank, symbols, n = self.rank, list(word), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(rank[pair], i, pair) for i in range(n - 1) if (pair := word[i : i + 2]) in rank]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if j >= n or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (right := pair + symbols[k]) in rank:
                    heappush(agenda, (rank[right], i, right))
            h = before[i]
            if h >= 0 and (left := symbols[h] + pair) in rank:
                heappush(agenda, (rank[left], h, left))
        ids: list[int] = []
        for symbol in symbols:
            if symbol:
                known = self.piece_ids.get(symbol)
                ids += [known] if known is not None else [self.byte_ids[b] for b in symbol.encode()]
        return ids

    def encode(self, text: str | None) -> bytes:
        """Begin id, ids and end id as little-endian unsigned 32-bit integers."""
        if not text:
            return self.begin + self.end
        text = SPACE + text.replace(" ", SPACE)
        if SPACE + SPACE in text or "\x00" in text:
            words = re.findall(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", text)
        else:
            words = text.replace(SPACE, "\x00" + SPACE).replace("\n", "\x00\n\x00").split("\x00")
        return self.begin + b"".join(map(self.words.__getitem__, words)) + self.end

    def decode(self, ids: bytes) -> str:
        return self.library.decode(memoryview(ids).cast("I").tolist())


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", result: str = "pieces") -> DataFrame:
    """``docs`` with a struct column ``result``: the packed ``ids`` and the text ``decoded`` from them."""

    def encode(texts: pd.Series) -> pd.DataFrame:
        with_model = codec(model_path)
        ids = [with_model.encode(text) for text in texts]
        return pd.DataFrame({"ids": ids, "decoded": [with_model.decode(x) for x in ids]})

    return docs.withColumn(result, F.pandas_udf(encode, RESULT)(F.col(text_col)))


def piece_digests(docs: DataFrame, model_path: str, text_col: str = "text", result: str = "digests") -> DataFrame:
    """Like :func:`encode_pieces`, with token counts and SHA-256 sums in place of the ids and texts."""

    def digest(texts: pd.Series) -> pd.DataFrame:
        with_model = codec(model_path)
        rows = []
        for text in texts:
            ids = with_model.encode(text)
            rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(with_model.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn(result, F.pandas_udf(digest, DIGESTS)(F.col(text_col)))
