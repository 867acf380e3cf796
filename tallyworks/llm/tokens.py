"""Document tokenization and chunking to the training sequence length."""

import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyworks.errors import TallyError
from tallyworks.llm.tasks import map_rows
from tallyworks.llm.words import text_bytes

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
BYTES_PER_TOKEN = 4

# Together, these limits cap each worker's word cache at about 75 MB.
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40

# Latin-1 letters with optional trailing punctuation. Lowercasing is the only normalization needed.
_SIMPLE_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@]*)")
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE = [
    code for code in range(256) if code == 32 or not chr(code).isprintable()
]
_BYTE_TO_UNICODE = {code: 256 + offset for offset, code in enumerate(_UNPRINTABLE)}
# Synthetic text that detects whether a tokenizer is sensitive to case, whitespace or adjacent words.
_PROBE_TEXT = " The QUICK fox's  den,\tisn't (very)\r\nFar: 12.5 Übergröße... "


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into chunks of ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``token_ids`` (little-endian uint32). Only the last chunk may be shorter.
    ``tokenizer_path`` points to a ``tokenizers`` file, which is broadcast to the executors. It
    defaults to :data:`TOKENIZER_FILE` in the ``TOKENIZER_DIR`` directory.

    Null or empty text produces one chunk containing only ``end_id``. Every row is tokenized,
    including rows with null or duplicate ids.
    """
    path = Path(tokenizer_path or _default_tokenizer_path())
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )

    def tokenize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = make_text_encoder(
                Tokenizer.from_str(tokenizer_bc.value["definition"])
            )
        encode = tokenizer_bc.value["encoder"]
        packed_end_id = _pack_ids([end_id])
        for doc_id, text in rows:
            ids = encode(text) + packed_end_id
            for chunk_idx, start in enumerate(
                range(0, len(ids) // BYTES_PER_TOKEN, max_tokens)
            ):
                chunk = ids[
                    start * BYTES_PER_TOKEN : (start + max_tokens) * BYTES_PER_TOKEN
                ]
                yield doc_id, chunk_idx, start, len(chunk) // BYTES_PER_TOKEN, chunk

    texts_df = docs.select(col("doc_id").cast("long"), text_bytes())
    return map_rows(
        texts_df,
        tokenize_partition,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as packed token ids, without adding special tokens.

    Tokenizers that fold case and discard whitespace encode each word independently, so results are
    cached per word, which is several times faster. Other tokenizers fall back to full-text encoding.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = _WordCache(tokenizer)
    probe = _PROBE_TEXT.encode()
    return cache.by_word if cache.by_word(probe) == cache.whole(probe) else cache.whole


class _WordCache(dict):
    """Cache of packed token ids, keyed by word."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model

    def whole(self, text: bytes) -> bytes:
        decoded = text.decode(errors="replace")
        return _pack_ids(self.tokenizer.encode(decoded, add_special_tokens=False).ids)

    def by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        match = _SIMPLE_WORD.fullmatch(word.decode(errors="replace"))
        if not match:
            ids = self.whole(word)
        elif (letters := match[1].lower().encode()) != word:
            ids = self[letters] + self[match[2].encode()]
        else:
            symbols = (
                match[1]
                if word.isascii()
                else word.decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
            ids = _pack_ids([token.id for token in self.model.tokenize(symbols)])

        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _default_tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise TallyError("Give tokenizer_path, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
