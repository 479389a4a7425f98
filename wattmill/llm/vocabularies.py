"""Path resolution for public tokenizer files."""

import os
from pathlib import Path


def resolve_vocabulary_path(name: str | Path) -> Path:
    """Resolve a tokenizer file path against ``TOKENIZER_DIR``, leaving absolute paths unchanged.

    Only the driver opens the file. Executors receive its contents by broadcast.
    """
    return (
        Path(name)
        if Path(name).is_absolute()
        else Path(os.environ["TOKENIZER_DIR"], name)
    )
