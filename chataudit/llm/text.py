"""Text columns as byte arrays inside tasks, and tables kept between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chataudit.session import scratch_path

#: Text bytes that a task turns into arrays at a time; a longer text is taken alone.
SLICE_BYTES = 1 << 20

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written table.

    The table survives the loss of executors and is read instead of computed anew.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each row begins (with the end appended)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most SLICE_BYTES of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = utf8(batch.column(batch.schema.get_field_index(text)))[1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, made longer than any column name of ``df``, so that no column has them."""
    return [name + "_" * max(map(len, df.columns), default=0) for name in names]


def with_text_columns(df: DataFrame, text: str, added: "StructType | str",
                      start: Callable[[], Callable[..., list]], keep: "list[str] | None" = None,
                      also: "tuple[str, ...]" = ()) -> DataFrame:
    """``df`` with columns that a Python function computes from the column ``text``.

    ``start`` runs once in each task and returns a function from a slice of the
    text column (and of the columns ``also``) to one Arrow array for each added
    column. ``keep`` lists the columns of ``df`` to return (default: all); an
    added column replaces one of the same name.
    """
    added = df.sparkSession.createDataFrame([], added).schema if isinstance(added, str) else added
    kept = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    schema = StructType([df.schema[c] for c in kept] + added.fields)
    df = df.select(*{c: df[f"`{c}`"] for c in [*kept, text, *also]}.values())

    def run(batches):
        make = start()
        for part in slices(batches, text):
            columns = {c: part.column(part.schema.get_field_index(c)) for c in (*kept, text, *also)}
            made = make(*(columns[c] for c in (text, *also)))
            yield pa.RecordBatch.from_arrays([columns[c] for c in kept] + made, schema.names)

    return df.mapInArrow(run, schema)


def words(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and how many words precede each row (with the total appended).

    A word is a run of bytes inside one row that ``blank`` doesn't mark.
    """
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = ~blank[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    first[offsets] = solid[offsets]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0)]
    last[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> pa.Array:
    """One string for each row: its words joined by one blank. ``before`` has each row's first word, and the total."""
    size = ends - starts + 1
    # No blank behind a row's last word.
    last = before[1:][np.diff(before) > 0] - 1
    size[last] -= 1
    joined = data[ranges(starts, size)]
    total = np.append(0, np.cumsum(size))
    joined[np.delete(total[1:], last) - 1] = 32
    return pa.Array.from_buffers(pa.string(), len(before) - 1, [None, pa.py_buffer(total[before].astype(np.int32)), pa.py_buffer(joined)])


#: For each byte, the byte with A-Z in lower case.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

#: Bytes that aren't ASCII letters or digits, nor part of another character.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all bits given."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15 | 1
_powers: "dict[str, np.ndarray]" = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1024)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers[name] = np.multiply.accumulate(row)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def run_hashes(units: np.ndarray, k: int, step: int = 1) -> np.ndarray:
    """A 64-bit hash of each run of k consecutive units (one fewer than k at the end have none).

    Units that are hashes of ``step`` smaller ones overlap: every step-th and the last tell the run.
    """
    n = len(units) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in (*range(0, k - 1, step), k - 1):
        total *= np.uint64(_BASE)
        total += units[j:j + n]
    return mixed(total)


def byte_runs(data: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of each run of k consecutive bytes."""
    n = len(data) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return mixed((total[k:] - total[:n]) * down[:n])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, count values each, in one array."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def complete_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, and where each group begins in them (with the end appended).

    The batches must be sorted by the integer column ``key``.
    """
    rest: "list[pa.Table]" = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        table = pa.Table.from_batches([batch])
        begin = len(keys) - int(np.searchsorted(keys[::-1] != keys[-1], True)) if keys[0] != keys[-1] else 0
        if rest and (begin or keys[0] != last):
            if keys[0] != last and not begin:
                whole, rest = pa.concat_tables(rest), []
            else:
                whole, rest = pa.concat_tables([*rest, table.slice(0, begin)]), []
            yield whole.combine_chunks(), bounds(whole, key)
        elif begin:
            whole = table.slice(0, begin)
            yield whole, bounds(whole, key)
        rest.append(table.slice(begin))
        last = keys[-1]
    if rest:
        whole = pa.concat_tables(rest).combine_chunks()
        yield whole, bounds(whole, key)


def repeated(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows whose integer ``key`` another row has too, and those without one.

    The batches must be sorted by ``key``. Only one row is held from batch to
    batch, however many share a key.
    """
    last, known = [], False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.concat_tables([*last, pa.Table.from_batches([batch])])
        keys = table[key].fill_null(0).to_numpy()
        same = keys[1:] == keys[:-1]
        keep = np.append(known, same) | np.append(same, False) | table[key].is_null().to_numpy()
        yield table.slice(0, len(keep) - 1).filter(pa.array(keep[:-1]))
        last, known = [table.slice(len(keep) - 1)], keep[-1]
    if known:
        yield last[0]


def bounds(table: pa.Table, key: str) -> np.ndarray:
    keys = table[key].to_numpy()
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
