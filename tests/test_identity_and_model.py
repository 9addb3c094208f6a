"""Identity clusters against a brute-force union-find; the no-show model on held-out months."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clinicframe import jobs
from clinicframe.plans import no_show
from clinicframe.sources.tables import read_table

from warehouse_dirs import scale_dir


def union_find_clusters(base: str) -> dict[tuple[str, str], tuple[str, int]]:
    appts = pq.read_table(os.path.join(base, "appointments.parquet"), columns=["csn", "mrn"]).to_pylist()
    charges = pq.read_table(os.path.join(base, "charges.parquet"), columns=["pat_enc_csn_id", "pat_id"]).to_pylist()
    mrns_by_csn: dict[int, set[str]] = {}
    for r in appts:
        if r["mrn"] is not None:
            mrns_by_csn.setdefault(r["csn"], set()).add(r["mrn"])
    parent: dict[tuple[str, str], tuple[str, str]] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in charges:
        if r["pat_id"] is None:
            continue
        for m in mrns_by_csn.get(r["pat_enc_csn_id"], ()):
            a, b = find(("mrn", m)), find(("pat_id", r["pat_id"]))
            if a != b:
                parent[a] = b
    members: dict[tuple, list] = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    out = {}
    for nodes in members.values():
        label = min(v for t, v in nodes if t == "mrn")
        for n in nodes:
            out[n] = (label, len(nodes))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    base = scale_dir(scale)
    want = union_find_clusters(base)
    got = {(r.id_type, r.id_value): (r.cluster_id, r.cluster_size)
           for r in jobs.patient_identity_linkage(spark, base).collect()}
    assert got == want


def _auc(pairs: list[tuple[float, float]]) -> float:
    pos = sorted(p for p, y in pairs if y == 1)
    neg = sorted(p for p, y in pairs if y == 0)
    import bisect
    wins = 0.0
    for p in pos:
        lo = bisect.bisect_left(neg, p)
        hi = bisect.bisect_right(neg, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_no_show_model_holds_out_and_ranks(spark, tmp_path):
    base = scale_dir("sf0.1")
    scores = jobs.no_show_risk_model(spark, base, model_path=str(tmp_path / "model"))
    appts = read_table(spark, base, "appointments")
    labelled = no_show.outcome_rows(no_show.booking_features(appts, read_table(spark, base, "patients")))
    joined = scores.join(labelled.select("csn", "label", "appt_date"), "csn")
    rows = joined.collect()
    assert rows, "no scored rows"
    assert min(r.appt_date for r in rows).isoformat() >= "2025-07-01"
    assert max(r.appt_date for r in rows).isoformat() <= "2025-10-31"
    assert all(0.0 <= r.no_show_probability <= 1.0 for r in rows)
    pairs = [(r.no_show_probability, r.label) for r in rows]
    n_pos = sum(1 for _, y in pairs if y == 1)
    assert n_pos >= 100 and len(pairs) - n_pos >= 100
    assert _auc(pairs) >= 0.62
    mean_p = sum(p for p, _ in pairs) / len(pairs)
    assert abs(mean_p - n_pos / len(pairs)) <= 0.03
    assert (tmp_path / "model" / "stages").exists()
    assert scores.select("csn").distinct().count() == scores.count()
    assert scores.filter(F.col("no_show_probability").isNull()).count() == 0
