"""Functions that run inside Spark tasks on Arrow batches.

They use only numpy and pandas, and the module is pickled by value, so
executors need nothing of this package installed to run them.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest loyalty balance: points are a 32-bit signed integer.
MAX_POINTS = 2147483647

FOLD_SCHEMA = "seq long, customer_id long, points int, status string, balance_after int"


def _walk(pts, bal, applied, lo, hi, b, top):
    """Re-walk changes ``lo:hi`` from balance ``b``, refusing out-of-range results."""
    i = lo
    while i < hi:
        j = min(hi, i + 4096)
        seg = b + np.cumsum(pts[i:j])
        out = (seg < 0) | (seg > top)
        if not out.any():
            bal[i:j] = seg
            b = int(seg[-1])
            i = j
            continue
        k = int(np.argmax(out))
        bal[i:i + k] = seg[:k]
        b = int(seg[k - 1]) if k > 0 else b
        bal[i + k] = b
        applied[i + k] = False
        i = i + k + 1
    return b


def fold_balances(batches):
    """Apply signed point changes per customer in ``seq`` order.

    Input rows are sorted by (customer_id, marker first, seq).  A marker row
    (``marker`` true) carries the customer's stored balance; a change without
    a marker before it belongs to an unknown customer.  Repeated deliveries of
    a change (equal ``seq``) are adjacent and counted once.  The balance is
    carried across Arrow batches, so a customer's changes stream through and
    are never held whole.  Within a batch each customer's run is a running
    sum; only a run that leaves 0..MAX_POINTS is re-walked from its first
    refusal.
    """
    top = MAX_POINTS
    carry = None  # (customer_id, known, balance or None, last seq)
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        ids = pdf["customer_id"].to_numpy(np.int64)
        seqs = pdf["seq"].to_numpy(np.int64)
        marker = pdf["marker"].to_numpy(bool)
        stored_null = pdf["stored_points"].isna().to_numpy()
        stored = pdf["stored_points"].fillna(0).to_numpy(np.int64)
        pts = pdf["points"].fillna(0).to_numpy(np.int64)
        new_run = np.ones(n, dtype=bool)
        new_run[1:] = ids[1:] != ids[:-1]
        same_prev = np.zeros(n, dtype=bool)
        same_prev[1:] = (~new_run[1:]) & (seqs[1:] == seqs[:-1]) & ~marker[1:] & ~marker[:-1]
        if carry is not None and ids[0] == carry[0]:
            new_run[0] = False
            same_prev[0] = (not marker[0]) and seqs[0] == carry[3]
        starts = np.flatnonzero(new_run | (np.arange(n) == 0))
        ends = np.append(starts[1:], n)
        run_of = np.repeat(np.arange(len(starts)), ends - starts)
        # Base balance of each run: its marker, the carried balance, or unknown.
        first = starts
        from_marker = marker[first]
        known = from_marker.copy()
        base_null = np.where(from_marker, stored_null[first], True)
        base = np.where(from_marker, stored[first], 0)
        if carry is not None and ids[0] == carry[0] and not marker[0]:
            known[0] = carry[1]
            base_null[0] = carry[2] is None
            base[0] = 0 if carry[2] is None else carry[2]
        change = ~marker & ~same_prev
        idx = np.flatnonzero(change)
        c_run = run_of[idx]
        c_pts = pts[idx]
        c_known = known[c_run]
        c_null = base_null[c_run]
        c_base = base[c_run]
        m = len(idx)
        bal = np.zeros(m, dtype=np.int64)
        applied = np.ones(m, dtype=bool)
        if m:
            c_start = np.ones(m, dtype=bool)
            c_start[1:] = c_run[1:] != c_run[:-1]
            s_idx = np.flatnonzero(c_start)
            e_idx = np.append(s_idx[1:], m)
            csum = np.cumsum(c_pts)
            offset = np.repeat(csum[s_idx] - c_pts[s_idx], e_idx - s_idx)
            bal = c_base + (csum - offset)
            live = c_known & ~c_null
            bad = live & ((bal < 0) | (bal > top))
            for r in np.unique(np.searchsorted(s_idx, np.flatnonzero(bad), side="right") - 1):
                _walk(c_pts, bal, applied, s_idx[r], e_idx[r], int(c_base[s_idx[r]]), top)
        # Carry the last customer's state into the next batch.
        last_run = len(starts) - 1
        last_changes = np.flatnonzero(c_run == last_run) if m else np.array([], dtype=np.int64)
        if len(last_changes):
            j = last_changes[-1]
            last_bal = None if (c_null[j] or not c_known[j]) else int(bal[j])
        else:
            last_bal = None if base_null[last_run] else int(base[last_run])
        carry = (int(ids[-1]), bool(known[last_run]), last_bal, int(seqs[-1]))
        status = np.where(~c_known, "not_found", np.where(applied, "applied", "rejected"))
        out_null = ~c_known | c_null
        balance = pd.array(np.where(out_null, 0, bal), dtype="Int32")
        balance[out_null] = pd.NA
        yield pd.DataFrame(
            {
                "seq": seqs[idx],
                "customer_id": ids[idx],
                "points": pd.array(c_pts, dtype="Int32"),
                "status": status,
                "balance_after": balance,
            }
        )
