"""Locate the vocabulary files of public tokenizers."""

import os
from pathlib import Path


def resolve_vocabulary_path(filename: str, directory: str | Path | None = None) -> Path:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file; its contents are sent to the executors.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return Path(directory) / filename
