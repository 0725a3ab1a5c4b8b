"""Common lines are dropped as a plain count over all documents says, in any number of batches."""

from __future__ import annotations

from collections import Counter

import pytest

from roadflow.llm.line_runs import SPACE, LineRuns, drop_common_lines

# Made-up documents that share lines in different case, with white space around them, or not at all.
ROWS = [(i, "\n".join(["Shared Line" if i % 2 else "  shared line\t", f"own {i}", "", "rare" if i < 3 else "all", "all"])) for i in range(12)]
ROWS += [(None, "all"), (None, None), (20, ""), (21, "all\n\nall\n"), (21, "all\n\nall\n"), (22, "É\n é\n" + "x\n" * 40_000)]


def plain(rows, least, shortest):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))

    texts = [(i, (t or "").split("\n")) for i, t in rows]
    seen = Counter(k for _, lines in texts for k in {key(x) for x in lines})
    out = []
    for i, lines in texts:
        kept = [x for x in lines if seen[key(x)] < least or len(key(x)) < shortest]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize(("least", "shortest", "batches"), [(10, 1, 4), (3, 0, 5), (2, 4, 1)])
def test_lines_go_as_a_plain_count_says(spark, least, shortest, batches):
    docs = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "doc_id long, text string, line_hash string, batch int").repartition(4)
    got = drop_common_lines(docs, least, shortest, batches)
    assert sorted(map(tuple, got.collect()), key=str) == plain(ROWS, least, shortest)
    assert drop_common_lines(docs.where("false"), least, shortest, batches).count() == 0


def test_runs_merge_settle_and_ignore_repeated_batches(spark):
    runs = LineRuns(spark, "some_runs", least=3)
    for batch in range(6):
        lines = [(1,), (1,), (1,), (100 + batch,), (7,)] if batch else [(1,), (1,), (1,)]
        runs.add(batch, spark.createDataFrame(lines, "line_hash long"))
        runs.add(batch, spark.createDataFrame([(99,)] * 5, "line_hash long"))
    assert [(first, last) for first, last, _ in runs.runs()] == [(0, 3), (4, 5)]
    held = {r.line_hash: r.documents for *_, t in runs.runs() for r in spark.table(t).collect()}
    assert held[1] == 3  # later batches left the settled line out
    assert sorted(r.line_hash for r in runs.common().collect()) == [1, 7]
    assert len(LineRuns(spark, "some_runs", least=3).runs()) == 2
    runs.remove()
    assert runs.runs() == []
