"""Run an external command over each partition of a DataFrame.

The records of a partition are written to files in a fresh folder, the
command runs once (under ``sh -c``, for empty partitions too) with the input
and output paths in the environment variables ``INPUT`` and ``OUTPUT``, and
the files it writes are read back as rows. Row data never enters the command
line. A non-zero exit or a time-out fails the task, and so the job once
Spark's retries are spent; each attempt gets its own folder, so retries are
safe to repeat.

Formats, for input and output independently:

``text``
    One record per row (the first column, a string). Every record is
    followed by the delimiter in one input file; the output file is split at
    the delimiter, trailing empty records dropped and inner ones kept.
``text_files``
    One file per ``(name, content)`` row, named by the base name of ``name``.
``binary_files``
    The same with ``content`` as bytes.

Placement operators (:func:`rebalance`, :func:`by_key`,
:func:`by_partition_id`) decide which records share a command run;
:func:`tree_reduce` merges per-partition results level by level.
"""

from __future__ import annotations

import os
import shutil
import subprocess
import tempfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame

SCHEMAS = {
    "text": "value STRING",
    "text_files": "name STRING, content STRING",
    "binary_files": "name STRING, content BINARY",
}

_CHUNK = 1 << 20


class CommandFailed(RuntimeError):
    """The command exited with a non-zero status or ran out of time."""


def _base_name(name: str) -> str:
    return name.replace("\\", "/").rstrip("/").rsplit("/", 1)[-1]


def _write_input(batches: Iterator[pa.RecordBatch], fmt: str, path: str, delimiter: str,
                 encoding: str) -> None:
    if fmt == "text":
        with open(path, "wb") as out:
            for batch in batches:
                for value in batch.column(0).to_pylist():
                    out.write(("" if value is None else value).encode(encoding))
                    out.write(delimiter.encode(encoding))
        return
    os.mkdir(path)
    seen: set[str] = set()
    for batch in batches:
        names = batch.column(0).to_pylist()
        contents = batch.column(1).to_pylist()
        for name, content in zip(names, contents):
            base = _base_name(name or "")
            if not base or base in (".", ".."):
                raise ValueError(f"file row without a usable name: {name!r}")
            if base in seen:
                raise ValueError(f"two input files share the name {base!r}")
            seen.add(base)
            data = content if isinstance(content, bytes | bytearray) else (content or "").encode(encoding)
            with open(os.path.join(path, base), "wb") as out:
                out.write(data)


def _read_text_records(path: str, delimiter: str, encoding: str) -> Iterator[str]:
    """Records of a delimited file, read in chunks; trailing empty records are
    dropped and inner ones kept."""
    if not os.path.exists(path):
        return
    pending_empty = 0
    rest = ""
    with open(path, encoding=encoding, newline="") as src:
        while True:
            chunk = src.read(_CHUNK)
            if not chunk:
                break
            parts = (rest + chunk).split(delimiter)
            rest = parts.pop()
            for record in parts:
                if record == "":
                    pending_empty += 1
                    continue
                for _ in range(pending_empty):
                    yield ""
                pending_empty = 0
                yield record
    if rest != "":
        for _ in range(pending_empty):
            yield ""
        yield rest


def _read_files(path: str, binary: bool, encoding: str) -> Iterator[tuple[str, object]]:
    if not os.path.isdir(path):
        return
    for entry in sorted(os.scandir(path), key=lambda e: e.name):
        if entry.is_file():
            with open(entry.path, "rb") as src:
                data = src.read()
            yield entry.name, (data if binary else data.decode(encoding, errors="replace"))


def _batches(rows: Iterator, fmt: str, size: int) -> Iterator[pa.RecordBatch]:
    schema = {
        "text": pa.schema([("value", pa.string())]),
        "text_files": pa.schema([("name", pa.string()), ("content", pa.string())]),
        "binary_files": pa.schema([("name", pa.string()), ("content", pa.binary())]),
    }[fmt]
    buf: list = []
    for row in rows:
        buf.append(row)
        if len(buf) >= size:
            yield _to_batch(buf, fmt, schema)
            buf = []
    if buf:
        yield _to_batch(buf, fmt, schema)


def _to_batch(buf: list, fmt: str, schema: pa.Schema) -> pa.RecordBatch:
    if fmt == "text":
        return pa.RecordBatch.from_arrays([pa.array(buf, pa.string())], schema=schema)
    names, contents = zip(*buf)
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array(contents, schema.field("content").type)],
        schema=schema)


def pipe(df: DataFrame, command: str, in_fmt: str = "text", out_fmt: str | None = None,
         delimiter: str = "\n", encoding: str = "utf-8", launcher: Sequence[str] = (),
         timeout: float = 3600.0, env: dict[str, str] | None = None,
         batch_rows: int = 8192) -> DataFrame:
    """Run ``command`` once per partition of ``df`` and return what it writes.

    ``launcher`` is an optional argument prefix (for example a container
    runtime invocation) placed before ``sh -c command``. ``env`` adds
    environment variables; ``INPUT`` and ``OUTPUT`` are always set. Output is
    read back in batches of ``batch_rows`` rows.
    """
    out_fmt = out_fmt or in_fmt
    if in_fmt not in SCHEMAS or out_fmt not in SCHEMAS:
        raise ValueError(f"formats must be among {sorted(SCHEMAS)}")
    extra = dict(env or {})
    prefix = list(launcher)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tempfile.mkdtemp(prefix="pitchlab-pipe-")
        try:
            inp = os.path.join(folder, "input")
            outp = os.path.join(folder, "output")
            _write_input(batches, in_fmt, inp, delimiter, encoding)
            if out_fmt != "text":
                os.mkdir(outp)
            proc_env = {**os.environ, **extra, "INPUT": inp, "OUTPUT": outp}
            try:
                done = subprocess.run([*prefix, "sh", "-c", command], cwd=folder, env=proc_env,
                                      capture_output=True, timeout=timeout)
            except subprocess.TimeoutExpired as exc:
                raise CommandFailed(f"command timed out after {timeout}s") from exc
            if done.returncode != 0:
                raise CommandFailed(
                    f"command exited with status {done.returncode}: "
                    f"{done.stderr.decode(errors='replace')[-2000:]}")
            if out_fmt == "text":
                rows = _read_text_records(outp, delimiter, encoding)
            else:
                rows = _read_files(outp, out_fmt == "binary_files", encoding)
            yield from _batches(rows, out_fmt, batch_rows)
        finally:
            shutil.rmtree(folder, ignore_errors=True)

    return df.mapInArrow(run, SCHEMAS[out_fmt])


# ----------------------------------------------------------------- placement


def rebalance(df: DataFrame, num_partitions: int) -> DataFrame:
    """Spread records evenly (round robin) over ``num_partitions``; this sets
    how many command runs there are."""
    return df.repartition(num_partitions)


def by_key(df: DataFrame, num_partitions: int, *keys: str | Column) -> DataFrame:
    """Hash-place records so that all records of one key share a partition,
    and so one command run."""
    return df.repartition(num_partitions, *keys)


def by_partition_id(df: DataFrame, num_partitions: int, partition_id: Column) -> DataFrame:
    """Place each record in the partition its integer ``partition_id`` names
    (taken modulo ``num_partitions``; null goes to partition 0)."""
    return df.repartitionById(num_partitions, partition_id)


# -------------------------------------------------------------------- reduce


def _ceil_root(n: int, d: int) -> int:
    """The smallest integer s with s ** d >= n."""
    s = max(1, int(round(n ** (1.0 / d))))
    while s ** d < n:
        s += 1
    while s > 1 and (s - 1) ** d >= n:
        s -= 1
    return s


def tree_reduce(df: DataFrame, command: str, depth: int = 2, fmt: str = "text",
                parts: int | None = None, **options) -> DataFrame:
    """Reduce all records to the output of one final command run.

    The command runs on every partition first. With ``P`` partitions and
    ``scale = max(ceil(P ** (1 / depth)), 2)``, a depth above 2 regroups the
    results into ``P div scale`` partitions (at least one) and repeats with
    ``depth - 1``; at depth 2 the results are merged into one partition and
    the command runs once more, unless only one partition was reduced. The
    command must be associative and commutative and accept its own output.
    ``parts`` is the number of partitions of ``df`` where it is known: asking a
    shuffled DataFrame for it runs everything before the shuffle.
    """
    if depth < 2:
        raise ValueError(f"depth must be at least 2, got {depth}")
    parts = df.rdd.getNumPartitions() if parts is None else parts
    reduced = pipe(df, command, fmt, fmt, **options)
    if parts <= 1:
        return reduced
    if depth > 2:
        scale = max(_ceil_root(parts, depth), 2)
        fewer = max(parts // scale, 1)
        return tree_reduce(reduced.repartition(fewer), command, depth - 1, fmt, fewer, **options)
    return pipe(reduced.repartition(1), command, fmt, fmt, **options)


def reduce_plan(parts: int, depth: int) -> list[int]:
    """Partition counts the reduce passes through, for ``parts`` input
    partitions: ``[16, 5, 1]`` for 16 partitions at depth 3."""
    plan = [parts]
    while parts > 1:
        if depth > 2:
            parts = max(parts // max(_ceil_root(parts, depth), 2), 1)
            depth -= 1
        else:
            parts = 1
        plan.append(parts)
    return plan
