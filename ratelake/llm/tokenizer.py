"""Public tokenizer files, read on the driver and sent to the executors with the code."""

from __future__ import annotations

import json
import os
from pathlib import Path


def rank_file(name: str, folder: str | None = None) -> bytes:
    """Content of ``<name>.tiktoken`` in ``folder``, which defaults to the variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken").read_bytes()


def added_tokens(name: str, folder: str | None = None) -> dict[str, int]:
    """Text and id of the tokens that ``<name>.json`` lists beside its ranks."""
    told = json.loads(Path(folder or os.environ["TOKENIZER_DIR"], f"{name}.json").read_text(encoding="utf-8"))
    return {token["content"]: token["id"] for token in told["added_tokens"]}
