"""Reports of a log kept as text files: line order, line ends, parameters and the command line."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from logs import BASIC, MIXED, visit

from clickwise.__main__ import main
from clickwise.plans.log_reports import read_log_reports, run_log_reports
from clickwise.sources.action_log import read_log_folder


def _write(folder: str, files: dict[str, str]) -> str:
    for name, text in files.items():
        path = Path(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return folder


def _reports(spark, log: str, out: str, **options):
    stats = run_log_reports(spark, log, out, **options)
    categories, conversion = read_log_reports(spark, out)
    return stats, sorted(map(tuple, categories.collect())), sorted(map(tuple, conversion.collect()))


def test_lines_keep_their_order_in_every_split(spark, scratch):
    texts = [f"line {i} " + "x" * (i % 37) for i in range(3000)]
    log = _write(f"{scratch}/log", {"dt=1/a.log": "\r\n".join(texts[:1700]), "dt=2/b.log": "\n".join(texts[1700:]) + "\n"})
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        lines = read_log_folder(spark, log)
        assert lines.rdd.getNumPartitions() > 5
        assert [r.value for r in lines.orderBy("line_id").collect()] == texts
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_reports_by_hand(spark, scratch):
    log = _write(f"{scratch}/log", {"a.log": "\n".join(BASIC + MIXED) + "\n\nbroken_line\n"})
    stats, categories, conversion = _reports(spark, log, f"{scratch}/out", n=3, path=(1, 2, 3, 4))
    assert stats == {"lines": 16, "left_out_of_categories": 2, "left_out_of_conversion": 2}
    # clicks, orders and payments each count, also within one row
    assert categories == [(1, "1", 3, 1, 1), (2, "2", 2, 4, 1), (3, "3", 1, 0, 2)]
    assert conversion == [(1, 1, 2, 4, 5, 0.8), (2, 2, 3, 1, 5, 0.2), (3, 3, 4, 1, 1, 1.0)]
    _, exclusive, _ = _reports(spark, log, f"{scratch}/exclusive", n=1, mode="exclusive")
    assert exclusive == [(1, "1", 3, 1, 1)]


@pytest.mark.parametrize("ending", ["\n", "\r", "\r\n"])
def test_cutting_the_log_changes_nothing(spark, scratch, ending):
    rng = random.Random(8)
    # all rows of a session share one time, so only the order of the lines tells what follows what
    sessions = [visit([rng.randint(1, 4) for _ in range(12)], f"s{i}", times=["2024-03-01 10:00:00"] * 12) for i in range(5)]
    lines = [line for rows in zip(*sessions) for line in rows]
    whole = _write(f"{scratch}/whole", {"a.log": "".join(f"{line}{ending}" for line in lines)})
    cuts = [0, *sorted(rng.sample(range(1, 60), 4)), 60]
    parts = {f"d{i}/x.log": "".join(f"{line}{ending}" for line in lines[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    path = (1, 2, 1, 3, 1, 2, 4)
    one = _reports(spark, whole, f"{scratch}/one", path=path)
    assert one == _reports(spark, _write(f"{scratch}/cut", parts), f"{scratch}/many", path=path)
    hops: dict[tuple[int, int], int] = {}
    for rows in sessions:
        pages = [int(row.split("_")[3]) for row in rows]
        for hop in zip(pages, pages[1:]):
            hops[hop] = hops.get(hop, 0) + 1
    places = {(1, 2): 1, (2, 1): 2, (1, 3): 3, (3, 1): 4, (2, 4): 6}
    assert {r[:4] for r in one[2]} == {(places[hop], *hop, n) for hop, n in hops.items() if hop in places}


def test_wrong_parameters_are_refused(spark, scratch):
    for options in ({"n": 0}, {"mode": "both"}, {"path": (1,)}):
        with pytest.raises(ValueError):
            run_log_reports(spark, scratch, f"{scratch}/out", **options)


def test_command_line(spark, scratch, capsys):
    log = _write(f"{scratch}/log", {"a.log": "\n".join(BASIC)})
    main(["log_reports", log, "--out", f"{scratch}/out", "--top", "2", "--counting", "exclusive", "--path", "1,2,3"])
    categories, conversion = read_log_reports(spark, f"{scratch}/out")
    assert categories.count() == 2
    assert [(r.position, r.from_page, r.to_page) for r in conversion.orderBy("position").collect()] == [(1, 1, 2), (2, 2, 3)]
    assert "conversion_rate" in capsys.readouterr().out
