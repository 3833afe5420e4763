"""Stream jobs on small made-up log files: restart without loss or double counting."""

from __future__ import annotations

import gzip
import os
import tempfile
from logfit.streaming import hourly


def _land(folder: str, name: str, lines: list[str]) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


def _line(host: str, day: int, hh: int, mm: int, status: int) -> str:
    # A made-up request line in Common Log Format.
    return f'{host} - - [{day:02d}/Jul/2024:{hh:02d}:{mm:02d}:00 -0400] "GET /p{mm}.html HTTP/1.0" {status} 10'


def _day_lines(day: int) -> list[str]:
    out = [_line(f"h{i % 3}.example.com", day, 9 + i // 20, i % 60, 404 if i % 7 == 0 else 200) for i in range(40)]
    return out + ["", "junk line", _line("late.example.com", day - 1, 23, 30, 500)]


def test_hourly_counts_equal_batch_counts(spark):
    base = tempfile.mkdtemp(prefix="hourly-test-")
    landing, out, ckpt = (os.path.join(base, p) for p in ("in", "out", "ckpt"))
    expected: dict[tuple, list] = {}
    for wave in ((2, 3), (4,)):
        for day in wave:
            lines = _day_lines(day)
            _land(landing, f"logs/s1/access-202407{day:02d}.log.gz", lines)
            for ln in lines:
                if ln.startswith("h") or ln.startswith("late"):
                    d, hh = int(ln.split("[")[1][:2]), int(ln.split(":")[1])
                    e = expected.setdefault((d, hh), [0, 0, set()])
                    e[0] += 1
                    e[1] += int(ln.rsplit(" ", 2)[1]) >= 400
                    e[2].add(ln.split(" ")[0])
        hourly.run_hourly_counts(spark, landing, out, ckpt, files_per_batch=1).awaitTermination()
    got = {(r["hour_start"].day, r["hour_start"].hour): (r["requests"], r["errors"], r["hosts"])
           for r in hourly.read_hourly_counts(spark, out).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in expected.items()}


def test_old_files_and_many_servers_lose_no_line(spark):
    base = tempfile.mkdtemp(prefix="hourly-servers-")
    landing, out, ckpt = (os.path.join(base, p) for p in ("in", "out", "ckpt"))
    for day in (2, 3):
        for server in range(6):
            name = f"logs/s{server}/access-202407{day:02d}.log.gz"
            _land(landing, name, _day_lines(day))
            if day == 2:
                stamp = os.path.getmtime(os.path.join(landing, name)) - 9 * 86_400
                os.utime(os.path.join(landing, name), (stamp, stamp))
    hourly.run_hourly_counts(spark, landing, out, ckpt, files_per_batch=2).awaitTermination()
    assert sum(r["requests"] for r in hourly.read_hourly_counts(spark, out).collect()) == 12 * 41
