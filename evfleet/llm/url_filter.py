"""Blocked and allowed web addresses, looked up in a sorted array of digests.

An entry is a host with the beginning of a path, such as ``example.net/en/``. It
covers the host and all its subdomains; where several entries fit, the longest
one decides, and the longer host among equals. Addresses that no entry covers
are allowed.

The entries' 64-bit digests lie sorted in a file beside the entries' text. The
file goes to every executor once, tasks map it into memory, and a whole batch of
addresses is probed by one binary search. A digest only counts as found if the
text stored with it is the one looked for, so collisions cannot block anything.
NULL addresses, and those without ``://``, have an empty host and path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.llm.folds import read_table
from evfleet.session import run_folder

#: Verdict, host and path beginning.
RULES = (
    ("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"),
)

_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_UPPER = {c: c + 32 for c in range(65, 91)}


def packed(rules: tuple[tuple[str, str, str], ...]) -> bytes:
    """The index file: the number of entries, digests in order, ends of the texts, verdicts, and the texts."""
    entries = sorted({host + path: verdict for verdict, host, path in rules}.items(),
                     key=lambda e: (xxhash.xxh64_intdigest(e[0]), e[0]))
    texts = [e.encode() for e, _ in entries]
    return b"".join([
        np.array([len(entries)], np.uint64).tobytes(),
        np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64).tobytes(),
        np.cumsum([len(t) for t in texts], dtype=np.uint64).tobytes(),
        np.array([verdict == "block" for _, verdict in entries], np.uint8).tobytes(), *texts])


class Index:
    """An index file mapped into memory."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view(np.uint64)[0])
        self.digests, self.ends = data[8:8 + 8 * n].view(np.uint64), data[8 + 8 * n:8 + 16 * n].view(np.uint64)
        self.blocks, self.texts = data[8 + 16 * n:8 + 17 * n], data[8 + 17 * n:]

    def find(self, keys: list[str]) -> list[int]:
        """The entry with each text, or -1."""
        digests = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
        found = []
        for key, digest, at in zip(keys, digests, np.searchsorted(self.digests, digests), strict=True):
            text, hit = key.encode(), -1
            while hit < 0 and at < len(self.digests) and self.digests[at] == digest:
                if self.texts[int(self.ends[at - 1]) if at else 0:int(self.ends[at])].tobytes() == text:
                    hit = int(at)
                at += 1
            found.append(hit)
        return found


def split_address(url: str | None) -> tuple[str, str]:
    found = _ADDRESS.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def judge(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``; ``rule`` is the deciding entry or NULL."""
    spark = pages.sparkSession
    folder = run_folder(spark, "url_filter")
    path = f"{folder}/{folder.rpartition('/')[2]}.index"
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    out = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(file)
    out.write(bytearray(packed(rules)))
    out.close()
    spark.sparkContext.addFile(path)
    name, lengths = path.rpartition("/")[2], sorted({len(r[2]) for r in rules})

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(SparkFiles.get(name))
        for batch in batches:
            places = [split_address(u) for u in batch["url"].to_pylist()]
            keys, owners = [], []
            for i, (host, path) in enumerate(places):
                labels = host.split(".")
                for k in range(len(labels)):
                    for n in lengths:
                        if n <= len(path):
                            keys.append(".".join(labels[k:]) + path[:n])
                            owners.append((i, len(keys[-1]), -k))
            best: dict[int, tuple[tuple[int, int], str, int]] = {}
            for key, (i, *rank), hit in zip(keys, owners, index.find(keys), strict=True):
                if hit >= 0 and (i not in best or tuple(rank) > best[i][0]):
                    best[i] = (tuple(rank), key, hit)
            verdicts = ["block" if i in best and index.blocks[best[i][2]] else "allow" for i in range(len(places))]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], pa.array([h for h, _ in places], pa.string()),
                 pa.array([p for _, p in places], pa.string()),
                 pa.array([best[i][1] if i in best else None for i in range(len(places))], pa.string()),
                 pa.array(verdicts, pa.string())], ["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string").alias("url")).mapInArrow(
        look, "page_id long, host string, path string, rule string, verdict string")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the address of every row of ``pages``."""
    return judge(read_table(spark, root, "pages"))
