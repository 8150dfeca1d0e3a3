from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture
def small_folder(sample_folder) -> str:
    return str(Path(sample_folder).with_name("sf0.001"))
