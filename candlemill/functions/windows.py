"""Window specifications and frames. Frame sizes are measured in bars, not days."""

from pyspark.sql import Column, Window, WindowSpec


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date. One bar per date keeps partition size bounded."""
    return Window.partitionBy("symbol").orderBy("date")


def company_window() -> WindowSpec:
    """Return a window partitioned by company and ordered by date."""
    return Window.partitionBy("company").orderBy("date")


def calendar_window(date: Column | str = "date") -> WindowSpec:
    """Return an unpartitioned window ordered by date. Use only with one row per date (36,525 rows per century)."""
    return Window.orderBy(date)


def trailing_frame(window: WindowSpec, size: int) -> WindowSpec:
    """Return a frame of up to ``size`` rows ending at the current row."""
    if size < 1:
        raise ValueError(f"a window needs at least one row, not {size}")
    return window.rowsBetween(1 - size, Window.currentRow)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame over the entire partition. Unlike an unordered window, it reuses the sort of ``window``."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
