"""Merkle manifest against a plain-Python tree. All rows are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from surveyloom.llm.merkle_manifest import prove_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copy string, tree string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """(root, for each node its siblings in order, its path as (before, after) pairs)."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for i, own in enumerate(at):
            first = own // 16 * 16
            paths[i].append(("".join(level[first:own]), "".join(level[own + 1:first + 16])))
            at[i] = own // 16
        level = [digest("".join(level[a:a + 16])) for a in range(0, len(level), 16)]
    return level[0], paths


def expected(rows):
    sources = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(*r[:5]) for r in sources[s]]) for s in names}
    root, tops = tree([trees[s][0] for s in names])
    out = {}
    for s, top in zip(names, tops):
        for row, own in zip(sources[s], trees[s][1]):
            folded = leaf(*row[:4], row[5])
            for before, after in own + top:
                folded = digest(before + folded + after)
            out[row[0]] = (leaf(*row[:5]), trees[s][0], root, digest("".join(a + b for a, b in own + top)), folded, folded == root)
    return out


def rows_of(n_by_source, rng):
    ids = iter(rng.sample(range(-10**6, 10**6), 20_000) + [2**63 - 1, -2**63, 2**40, 2**55])
    rows = []
    for source, n in n_by_source.items():
        for _ in range(n):
            text = rng.choice([None, "", "Grüße, 7:a", "plain", "A" * rng.randrange(2000)])
            rows.append((next(ids), source, rng.choice([None, "en"]), rng.choice([None, 3]), text, rng.choice([text, text, "other"]), "x"))
    return rows


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 17, "": 1}, {"hot": 9000, "é": 4097, "Z": 4096, "z": 256, None: 2, **{f"s{k}": 1 for k in range(20)}}])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rows = rows_of(sizes, random.Random(5))
    got = {r[0]: tuple(r[1:]) for r in prove_rows(spark.createDataFrame(rows, SCHEMA), {"text": "copy"}).collect()}
    assert got == expected(rows)


def test_repeated_and_missing_ids(spark):
    rows = [(k, "a", "en", 1, f"t{k}", None, None) for k in range(40)]
    repeated = [rows[3]] * 5 + [(7, "a", "en", 1, "another text", None, None)]
    missing = [(None, "a", None, None, None, None, None), (None, "nothing else", None, None, None, None, None)]
    got = prove_rows(spark.createDataFrame(rows + repeated + missing, SCHEMA)).collect()
    assert len(got) == 48
    versions = {leaf(*r[:5]): r for r in (rows[7], repeated[-1])}
    kept = [r for r in rows if r[0] != 7] + [versions[min(versions)]]
    want = expected([(*r[:5], r[4], None) for r in kept])
    assert sorted(tuple(r[1:]) for r in got if r["verified"]) == sorted([*want.values()] + [want[3]] * 5)
    others = [r for r in got if not r["verified"]]
    assert sorted(r["leaf"] for r in others) == sorted([max(versions), *(leaf(*r[:5]) for r in missing)])
    assert {(r["proof_sha256"], r["folded_root"], r["root"]) for r in others} == {(None, None, want[3][2])}


def test_empty_table(spark):
    assert prove_rows(spark.createDataFrame([], SCHEMA)).count() == 0
