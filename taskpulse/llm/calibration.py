"""Thresholds set by labelled rows."""

from __future__ import annotations

import numpy as np


def best_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray | None = None) -> float:
    """The score above which rows are bad, with the fewest wrong verdicts; a good row lost counts double.

    ``good`` says which rows are. With ``bad``, both are the numbers of such rows
    that each of some different scores has.
    Without any good row there is nothing to tell bad ones from, and none is.
    """
    bad = ~good if bad is None else bad
    if not good.any():
        return float(scores.max(initial=0.0))
    order = np.argsort(scores)
    scores, good, bad = scores[order], good[order], bad[order]
    wrong = np.append(0, np.cumsum(bad)) + 2 * (good.sum() - np.append(0, np.cumsum(good)))
    k = int(np.argmin(wrong))
    if k in (0, len(scores)):
        return float(scores[-1]) if k else -1.0
    return float((scores[k - 1] + scores[k]) / 2)
