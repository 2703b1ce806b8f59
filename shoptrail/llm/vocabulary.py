"""Read the files of byte-level tokenizers, in the JSON format of the tokenizers library."""

import json
import os
from pathlib import Path

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Tokenizer files map these bytes to the same code points, and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)


def read_tokenizer_file(path: str | None = None) -> dict:
    """Load a tokenizer config, by default from ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    Raise ``ValueError`` if it has a normalizer or does not use plain byte-level pre-tokenization.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    config = json.loads(file.read_text("utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if config["normalizer"] or pre_tokenizer.get("type") != "ByteLevel" or not is_plain:
        raise ValueError(f"{file} is not a plain byte-level tokenizer.")
    return config


def piece_bytes(piece: str) -> bytes:
    """Decode a vocabulary piece from a tokenizer file into raw bytes."""
    return piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
