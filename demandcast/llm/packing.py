"""Packing of documents into training sequences of a fixed length with as little slack as possible.

Only piece lengths matter for packing, and there are at most ``size`` of them. So the lengths are counted in Spark,
the plan is made over those counts, and tasks then look up the place of each piece: nothing that grows with the corpus
reaches the driver, and no two sequences need to be packed one after the other.

Each step of the plan is a minimum-bin-slack search: it takes the longest piece left, finds by subset sums over the
lengths left the combination that fills the sequence best, and uses it as often as the counts allow.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.encoding import ByteEncoder
from demandcast.llm.storage import stored
from demandcast.llm.tasks import map_rows

SEQUENCE_LENGTH = 1024
END_ID = 2


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Tokenise ``docs`` and cut what is longer than ``size`` ids into pieces; only the first may be shorter.

    Every row gives its own pieces, a null text those of an empty one: just ``end_id``. ``part`` and ``nth`` number
    the pieces of one length: ``nth`` counts them within the task ``part``.
    """
    end = end_id.to_bytes(4, "little")

    def make():
        encoder, part, seen = ByteEncoder(tokenizer), TaskContext.get().partitionId(), [0] * (size + 1)

        def pieces(row):
            ids = encoder.encode(row["text"]) + end
            n = len(ids) // 4
            cuts = [0, *range(n % size or size, n + 1, size)]
            for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                length = stop - start
                yield row["doc_id"], piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), part, seen[length]
                seen[length] += 1

        return pieces

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    return map_rows(docs.select("doc_id", "text"), make, schema)


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, longest first, that fill ``room`` as far as ``counts`` allow.

    Bit n of a row of ``reached`` is set if the lengths up to there can sum to n.
    """
    lengths, reached = [], [1]
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            lengths.append(length)
            reached.append((reached[-1] | reached[-1] << length) & ((1 << room + 1) - 1))
            if reached[-1] >> room:
                break
        if reached[-1] >> room:
            break
    total, chosen = reached[-1].bit_length() - 1, []
    for k in range(len(lengths), 0, -1):
        if not reached[k - 1] >> total & 1:
            chosen.append(lengths[k - 1])
            total -= lengths[k - 1]
    return sorted(chosen, reverse=True)


def packing_plan(counts: dict[int, int], size: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """For each length, rows (first rank, first sequence, pieces per sequence, offset), ascending by rank.

    The pieces of a length take the places in the order of their ranks.
    """
    left, used = dict(counts), dict.fromkeys(counts, 0)
    plan: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in counts}
    sequence = 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = [longest, *fullest({k: n for k, n in rest.items() if n}, size - longest)]
        each = {k: chosen.count(k) for k in chosen}
        times, offset = min(left[k] // n for k, n in each.items()), 0
        for length, n in each.items():
            plan[length].append((used[length], sequence, n, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Place every piece of every document: its sequence and the offset there. Sequences have no gaps.

    Columns: those of ``token_pieces`` without the numbering, then ``sequence_id`` and ``offset``. Rows that repeat
    are packed each time; a table without rows gives none.
    """
    pieces = stored(token_pieces(docs, tokenizer, size, end_id), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = packing_plan(totals, size)

    def make():
        ranks = {length: [row[0] for row in rows] for length, rows in plan.items()}

        def place(row):
            length, rank = row["length"], row["first"] + row["nth"]
            first, sequence, each, offset = plan[length][bisect_right(ranks[length], rank) - 1]
            turn, copy = divmod(rank - first, each)
            yield (*(row[c] for c in kept), sequence + turn, offset + copy * length)

        return place

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return map_rows(pieces.join(firsts, ["length", "part"]), make, schema)
