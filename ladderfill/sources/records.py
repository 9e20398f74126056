"""Records of large delimited files, each file cut among many tasks.

A quoted field may hold line breaks, so whether a line ends its record depends on all quotes before it.
A first pass finds for every piece of a file whether it ends inside a quoted field, both for a start inside
and outside one.  Chained from the start of each file, this tells where every piece's first record begins.
A record that runs on into the next piece belongs to the piece it starts in.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

from pyspark import RDD
from pyspark.sql import Row, SparkSession


def quote_tracker(sep: str) -> Callable[[str, bool], bool]:
    """A function of a line and whether it starts inside a quoted field, telling whether it ends inside one.

    Quotes inside quoted fields are doubled; in a field that starts with another character they are plain text.
    """
    quoted, rest = '"[^"]*+(?:""[^"]*+)*+', f"[^{re.escape(sep)}]*+"
    unclosed = re.compile(f'(?:(?:{quoted}"{rest}|(?!"){rest}){re.escape(sep)})*+{quoted}')

    def ends_inside(line: str, inside: bool) -> bool:
        return unclosed.fullmatch('"' + line if inside else line) is not None if '"' in line else inside

    return ends_inside


def _pieces(lines: Iterable[Row]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    for piece, own in groupby(lines, key=lambda line: (line.file, line.start)):
        yield piece, (line.value for line in own)


def delimited_records(spark: SparkSession, files: Sequence[str], sep: str, line_end: str) -> RDD[str]:
    """The text of every record of the files but their headers.

    A ``line_end`` in a quoted field becomes a plain line feed, as where Spark's reader takes a file whole.
    Only the pieces' states and the rests of records that cross a border pass through the driver.
    """
    ends_inside = quote_tracker(sep)
    # All passes read one RDD, whose pieces stay the same however many cores there are.
    lines = (spark.read.option("lineSep", line_end).text(list(files))
             .selectExpr("value", "_metadata.file_path AS file", "_metadata.file_block_start AS start").rdd)

    def states(rows):
        for piece, own in _pieces(rows):
            outside, inside = False, True
            for line in own:
                outside, inside = ends_inside(line, outside), ends_inside(line, inside)
            yield piece, outside, inside

    found, cut, open_ = sorted(lines.mapPartitions(states).collect()), set(), False
    for piece, outside, inside in found:
        open_ = open_ and piece[1] > 0
        if open_:
            cut.add(piece)
        open_ = inside if open_ else outside

    def first_rests(rows):
        for piece, own in _pieces(rows):
            if piece in cut:
                rest, open_ = [], True
                while open_ and (line := next(own, None)) is not None:
                    rest.append(line)
                    open_ = ends_inside(line, open_)
                yield piece, (rest, open_)

    rests, follows, owner = dict(lines.mapPartitions(first_rests).collect()) if cut else {}, {}, None
    for piece, _, _ in found:
        rest, open_ = rests.get(piece, ([], False))
        if rest:
            follows.setdefault(owner, []).extend(rest)
        owner = owner if open_ else piece

    def records(rows):
        for piece, own in _pieces(rows):
            record, open_, skip = [], piece in cut, piece in cut or piece[1] == 0
            for line in own:
                record.append(line)
                open_ = ends_inside(line, open_)
                if not open_:
                    if not skip and record != [""]:
                        yield "\n".join(record)
                    record, skip = [], False
            if record and not skip:
                yield "\n".join(record + follows.get(piece, []))

    return lines.mapPartitions(records)
