"""Cheapest way to carry units from places that have them to places that take them."""

from __future__ import annotations

import numpy as np


def cheapest_flow(cost: np.ndarray, supply: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Units carried from each row to each column at the least total cost.

    As many units are carried as the smaller side has.  Costs must not be negative.  The work
    depends on the number of places, not on that of the units.

    Rows are served in turn.  Each unit takes the cheapest chain to a column with room; on the
    way it may push units of other rows to another column.  Prices per row and column keep the
    remaining costs of all chains at zero or more, so that each search ends near its start.
    """
    if supply.sum() > demand.sum():
        return cheapest_flow(cost.T, demand, supply).T
    rows, columns = cost.shape
    flow = np.zeros((rows, columns), dtype=np.int64)
    room = demand.astype(np.int64)
    row_price, column_price = np.zeros(rows), np.zeros(columns)
    for start in range(rows):
        left = int(supply[start])
        while left:
            row_far, far = np.full(rows, np.inf), np.full(columns, np.inf)
            via_row, via_column = np.full(columns, -1), np.full(rows, -1)
            open_column = np.ones(columns, dtype=bool)
            row_far[start], reached = 0.0, np.array([start])
            while True:
                step = row_far[reached, None] + cost[reached] - row_price[reached, None] - column_price
                nearest = step.argmin(axis=0)
                length = step[nearest, np.arange(columns)]
                better = open_column & (length < far)
                far[better], via_row[better] = length[better], reached[nearest[better]]
                end = int(np.where(open_column, far, np.inf).argmin())
                open_column[end] = False
                if room[end]:
                    break
                reached = np.flatnonzero((flow[:, end] > 0) & np.isinf(row_far))
                row_far[reached], via_column[reached] = far[end], end
                if not reached.size:
                    reached = np.array([start])
            seen = np.isfinite(row_far)
            row_price[seen] += far[end] - row_far[seen]
            column_price[~open_column] -= far[end] - far[~open_column]
            chain, column = [], end
            while True:
                row = via_row[column]
                chain.append((row, column, via_column[row]))
                if row == start:
                    break
                column = via_column[row]
            units = min([left, int(room[end])] + [int(flow[r, c]) for r, _, c in chain if c >= 0])
            for r, to, back in chain:
                flow[r, to] += units
                if back >= 0:
                    flow[r, back] -= units
            room[end] -= units
            left -= units
    return flow
