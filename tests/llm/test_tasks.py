"""Tests for the helpers that limit Python worker memory usage."""

import platform
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest

from candlemill.llm.tasks import CHUNK_BYTES, BoundedCache, iter_chunks

# Every hundredth block stays in use, so the allocator cannot just shrink its heap from the top.
FRAGMENTING_SCRIPT = """
from pathlib import Path
from candlemill.llm.tasks import release_memory

blocks = [b"x" * size for size in [4000] * 100_000][::100]
print(Path("/proc/self/statm").read_text().split()[1])
release_memory()
print(Path("/proc/self/statm").read_text().split()[1])
"""


@pytest.mark.skipif(platform.libc_ver()[0] != "glibc", reason="needs the GNU C library")
def test_releases_freed_memory_to_os():
    output = subprocess.check_output(
        [sys.executable, "-c", FRAGMENTING_SCRIPT], cwd=Path(__file__).parents[2]
    )
    pages_before, pages_after = map(int, output.split())
    assert pages_after < pages_before / 2


def test_chunks_contain_each_text_once_without_splitting():
    texts = pa.array(
        [None, "", "x" * (3 * CHUNK_BYTES), *["y" * (CHUNK_BYTES // 4)] * 9, None]
    )
    chunks = [texts[row_slice].to_pylist() for row_slice in iter_chunks(texts)]
    assert sum(chunks, []) == texts.to_pylist() and list(map(len, chunks)) == [
        3,
        4,
        4,
        2,
    ]


def test_cache_clears_when_full_and_returns_correct_values():
    cache = BoundedCache(len, megabytes=0.01)
    assert all(cache[str(number)] == len(str(number)) for number in range(5000))
    assert len(cache) < 100
