import datetime as dt
import tempfile


from hourglass.streaming import landed
from tests.builders import PAGES, page, rows


def _entry(i, minutes, **kw):
    e = {"id": i, "timeLogged": "2026-11-02T15:00:00Z", "minutes": minutes, "isBillable": True, "userId": 7}
    e.update(kw)
    return e


def test_latest_versions_deletes_duplicates_and_restart(spark):
    src = tempfile.mkdtemp(prefix="hourglass-test-landing-")
    def t(h):
        return dt.datetime(2026, 11, 20, h, tzinfo=dt.timezone.utc)

    first = [page("timelogs", {"timelogs": [_entry(1, 60), _entry(2, 30)]}, page_no=1, landed=t(1)),
             page("timelogs", {"timelogs": [_entry(3, 15)]}, page_no=1, extract="oosoob", landed=t(1))]
    second = [page("timelogs", {"timelogs": [_entry(1, 90), _entry(2, 30, deleted=True),
                                             _entry(4, 45, timeLogged="2026-01-05T10:00:00Z")]}, page_no=2, landed=t(2)),
              page("timelogs", {"timelogs": [_entry(1, 60), _entry(2, 30)]}, page_no=1, landed=t(1),
                   path="landing/b1/timelogs-full/page-00001.json")]
    rows(spark, PAGES, first).write.parquet(f"{src}/part-1")
    sink, ckpt = f"{src}-out", f"{src}-out/checkpoint"
    latest = landed.run_landed_timelogs(spark, f"{src}/part-*", sink, ckpt)
    assert sorted((r.timelog_id, r.minutes) for r in latest.collect()) == [(1, 60), (2, 30)]
    rows(spark, PAGES, second).write.parquet(f"{src}/part-2")
    latest = landed.run_landed_timelogs(spark, f"{src}/part-*", sink, ckpt)
    got = sorted((r.timelog_id, r.minutes, r.hours) for r in latest.collect())
    assert got == [(1, 90, 1.5), (4, 45, 0.75)]
    again = landed.run_landed_timelogs(spark, f"{src}/part-*", sink, ckpt)
    assert sorted((r.timelog_id, r.minutes) for r in again.collect()) == [(1, 90), (4, 45)]
    upto = landed.compact(spark, f"{src}-out")
    assert landed.compact(spark, f"{src}-out") == upto
    # A late, older copy of the deleted entry arrives after compaction: the tombstone keeps it out.
    rows(spark, PAGES, [page("timelogs", {"timelogs": [_entry(2, 30)]}, page_no=1, landed=t(0),
                             path="landing/b0/timelogs-full/page-00001.json")]).write.parquet(f"{src}/part-3")
    after = landed.run_landed_timelogs(spark, f"{src}/part-*", sink, ckpt)
    assert sorted((r.timelog_id, r.minutes) for r in after.collect()) == [(1, 90), (4, 45)]
    daily = {(r.user_id, r.log_date): (r.hours, r.entries) for r in landed.user_daily_hours(latest).collect()}
    assert daily == {(7, dt.date(2026, 11, 2)): (1.5, 1), (7, dt.date(2026, 1, 5)): (0.75, 1)}
