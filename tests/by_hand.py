"""Plain-Python reference implementations of several jobs, each named after the job it checks."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, product
from statistics import correlation, fmean, pvariance
from typing import NamedTuple

from rackrank.sources.schemas import ARTICLE_ATTRIBUTES, TABLES
from tests.support import read_table_rows


class Purchase(NamedTuple):
    day: dt.date
    row_no: int
    customer: str
    article: int

    @property
    def week(self) -> dt.date:
        return self.day + dt.timedelta((1 - self.day.weekday()) % 7)


def _load_purchases(data_dir: str) -> list[Purchase]:
    fields = ("t_dat", "row_no", "customer_id", "article_id")
    rows = (
        Purchase(*map(row.get, fields))
        for row in read_table_rows(data_dir, "purchases")
    )
    return sorted(row for row in rows if None not in row)


def _ids(data_dir: str, table: str, column: str = "customer_id") -> set:
    return {row[column] for row in read_table_rows(data_dir, table)} - {None}


def _load_customer_attribute(data_dir: str, column: str) -> dict:
    rows = sorted(read_table_rows(data_dir, "customers"), key=lambda row: row["row_no"])
    return {row["customer_id"]: row[column] for row in rows}


def _top_k(scores: dict, k: int = 12) -> list[int]:
    return sorted(scores, key=lambda article: (-round(scores[article], 9), article))[:k]


def _build_timelines(purchases: list[Purchase]) -> dict[str, list[int]]:
    timelines = defaultdict(list)
    for purchase in purchases:
        timelines[purchase.customer].append(purchase.article)
    return timelines


def _decay(days: int, rate: float = 0.2) -> float:
    return max(0.0, 25_000 / math.sqrt(days) + 150_000 * math.exp(-rate * days) - 1000)


def _trend_scores(purchases: list[Purchase], week: dt.date) -> dict[int, int]:
    weeks_sold = Counter(
        article
        for article, _ in {(p.article, p.week) for p in purchases if p.week <= week}
    )
    units = Counter(p.article for p in purchases if p.week == week)
    return {article: count * weeks_sold[article] for article, count in units.items()}


def _get_active_article_purchases(
    purchases: list[Purchase],
) -> list[tuple[Purchase, int, float]]:
    units = Counter((p.article, p.week) for p in purchases)
    latest = purchases[-1]
    return [
        (
            p,
            max(1, (latest.day - p.day).days),
            units[p.article, latest.week] / units[p.article, p.week],
        )
        for p in purchases
        if units[p.article, latest.week]
    ]


class _TrendModel:
    def __init__(
        self, purchases: list[Purchase], rate: float = 0.2, min_score: int = 100
    ):
        self.fallback = _top_k(_trend_scores(purchases, purchases[-1].week))
        self.worth = defaultdict(Counter)
        self.min_score = min_score
        for purchase, days, sales_ratio in _get_active_article_purchases(purchases):
            self.worth[purchase.customer][purchase.article] += sales_ratio * _decay(
                days, rate
            )

    def own(self, customer: str) -> dict[int, float]:
        scores = {
            article: round(score, 6) for article, score in self.worth[customer].items()
        }
        return {
            article: scores[article]
            for article in _top_k(scores)
            if scores[article] > self.min_score
        }

    def listed(self, customer: str) -> list[int]:
        return [*self.own(customer), *self.fallback][:12]


class _NextItemModel:
    def __init__(self, timelines, max_lag: int = 3):
        transitions = defaultdict(Counter)
        self.max_lag = max_lag
        for history, lag in product(timelines, range(1, max_lag + 1)):
            for source, target in zip(history, history[lag:]):
                transitions[source][target] += Fraction(1, lag)
        self.weights = {
            source: {
                target: float(counts[target] / counts.total())
                for target in _top_k(counts, 100)
            }
            for source, counts in transitions.items()
        }

    def scores(self, history: list[int]) -> Counter:
        scores = Counter()
        for lag, source in enumerate(history[::-1][: self.max_lag], start=1):
            scores.update(
                {
                    target: weight / lag
                    for target, weight in self.weights.get(source, {}).items()
                }
            )
        return scores


def _model_lists(data_dir: str, purchases: list[Purchase]) -> dict[str, list[int]]:
    known_customers = _ids(data_dir, "customers")
    fallback = _TrendModel(purchases).fallback
    timelines = _build_timelines(
        [p for p in purchases if p.customer in known_customers]
    )
    model = _NextItemModel(
        t[: -max(1, (len(t) - 1) // 100)] if t[2:] else t for t in timelines.values()
    )
    predictions = {
        customer: _top_k(model.scores(t)) for customer, t in timelines.items() if t[2:]
    }
    return {
        customer: list(dict.fromkeys(recs + fallback))[:12]
        for customer, recs in predictions.items()
        if recs
    }


def _split_holdout(
    purchases: list[Purchase], week: dt.date | None = None
) -> tuple[list[Purchase], dict]:
    week = week or purchases[-1].week
    return [p for p in purchases if p.week < week], _build_timelines(
        [p for p in purchases if p.week == week]
    )


def _evaluate_recommendations(
    holdout: dict[str, list[int]], recommend
) -> tuple[int, float, float]:
    """Return the number of holdout customers, MAP@12 and the hit rate."""
    avg_precisions = []
    for customer, actual in holdout.items():
        recs = recommend(customer)
        hit_ranks = sorted(
            recs.index(article) + 1 for article in set(actual) if article in recs
        )
        precisions = (hits / rank for hits, rank in enumerate(hit_ranks, start=1))
        avg_precisions.append(sum(precisions) / min(12, len(set(actual))))
    return len(holdout), fmean(avg_precisions), fmean(map(bool, avg_precisions))


def _build_ranked_rows(key, scores: dict) -> list[tuple]:
    return [
        (key, rank, article, scores[article])
        for rank, article in enumerate(_top_k(scores), start=1)
    ]


def next_item_model(data_dir):
    for source, weights in _NextItemModel(
        _build_timelines(_load_purchases(data_dir)).values()
    ).weights.items():
        yield from (
            (source, *pair, rank) for rank, pair in enumerate(weights.items(), start=1)
        )


def next_item_recommendations(data_dir):
    timelines = _build_timelines(_load_purchases(data_dir))
    model = _NextItemModel(timelines.values())
    for customer, history in timelines.items():
        yield from _build_ranked_rows(customer, model.scores(history))


def next_item_rollout(data_dir):
    timelines = _build_timelines(_load_purchases(data_dir))
    model = _NextItemModel(timelines.values())
    for customer, history in timelines.items():
        recs = []
        for step in range(1, 13):
            scores = {
                item: s
                for item, s in model.scores(history + recs).items()
                if item not in recs
            }
            if scores:
                recs += _top_k(scores, 1)
                yield customer, step, recs[-1], scores[recs[-1]]


def compare_models(data_dir):
    timelines = list(_build_timelines(_load_purchases(data_dir)).values())
    train = [history[: max(2, len(history) - 2)] for history in timelines]
    popularity = Counter(article for history in train for article in history[1:])
    models = {f"lag_{lag}": _NextItemModel(train, lag).scores for lag in (1, 3)}
    splits = {
        "valid": [t[:-1] for t in timelines if t[3:]],
        "test": [t for t in timelines if t[2:]],
    }
    metrics = {}
    for (name, scorer), split in product(
        (models | {"popular": lambda _: popularity}).items(), splits
    ):
        predictions = [(_top_k(scorer(t[:-1]), 10), t[-1]) for t in splits[split]]
        hit_ranks = [
            recs.index(actual) + 1 for recs, actual in predictions if actual in recs
        ]
        gains = sum(1 / r for r in hit_ranks), sum(
            1 / math.log2(r + 1) for r in hit_ranks
        )
        totals = len(hit_ranks), *gains, len(hit_ranks), len(hit_ranks) / 10
        metrics[name, split] = len(predictions), *(
            total / len(predictions) for total in totals
        )
    best_model = max(
        sorted({name for name, _ in metrics}),
        key=lambda name: metrics[name, "valid"][2],
    )
    return [(*key, *values, key[0] == best_model) for key, values in metrics.items()]


def blended_recommendations(data_dir):
    trend = _TrendModel(_load_purchases(data_dir))
    model_recs = _model_lists(data_dir, _load_purchases(data_dir))
    for customer in _ids(data_dir, "audience") | model_recs.keys():
        prediction = " ".join(
            f"{article:010d}"
            for article in model_recs.get(customer) or trend.listed(customer)
        )
        yield customer, prediction, "model" if customer in model_recs else "trend"


def rolling_backtest(data_dir):
    purchases = _load_purchases(data_dir)
    for week in (
        purchases[-1].week - dt.timedelta(weeks=offset) for offset in range(4)
    ):
        train, holdout = _split_holdout(purchases, week)
        if holdout:
            yield week, *_evaluate_recommendations(holdout, _TrendModel(train).listed)[
                :2
            ]


def decay_grid_search(data_dir):
    train, holdout = _split_holdout(_load_purchases(data_dir))
    grid = {
        (rate_pct, min_score): _evaluate_recommendations(
            holdout, _TrendModel(train, rate_pct / 100, min_score).listed
        )[1]
        for rate_pct, min_score in product((10, 20, 40), (100, 1000, 10_000))
    }
    return [
        (*params, score, [params] == _top_k(grid, 1)) for params, score in grid.items()
    ]


def segment_backtest(data_dir):
    train, holdout = _split_holdout(_load_purchases(data_dir))
    counts = Counter(purchase.customer for purchase in train)
    bounds = pairwise([0, 1, 10, 100, math.inf])
    for segment, (lower, upper) in zip(("new", "light", "regular", "heavy"), bounds):
        if segment_holdout := {
            key: actual
            for key, actual in holdout.items()
            if lower <= counts[key] < upper
        }:
            yield segment, *_evaluate_recommendations(
                segment_holdout, _TrendModel(train).listed
            )


def blend_backtest(data_dir):
    train, holdout = _split_holdout(_load_purchases(data_dir))
    trend = _TrendModel(train)
    model_recs = _model_lists(data_dir, train)
    yield "trend", *_evaluate_recommendations(holdout, trend.listed)
    yield "fallback", *_evaluate_recommendations(holdout, lambda _: trend.fallback)
    yield "blend", *_evaluate_recommendations(
        holdout, lambda customer: model_recs.get(customer) or trend.listed(customer)
    )


def distinct_trending_lists(data_dir):
    trend = _TrendModel(_load_purchases(data_dir))
    for customer in _ids(data_dir, "audience"):
        scores = trend.own(customer)
        for rank, article in zip(
            range(1, 13), dict.fromkeys([*scores, *trend.fallback])
        ):
            yield customer, rank, article, (
                "own" if article in scores else "fallback"
            ), scores.get(article)


def weekly_trending_history(data_dir):
    purchases = _load_purchases(data_dir)
    for week in {purchase.week for purchase in purchases}:
        yield from _build_ranked_rows(week, _trend_scores(purchases, week))


def age_band_trending(data_dir):
    purchases = _load_purchases(data_dir)
    ages = _load_customer_attribute(data_dir, "age")
    bands = defaultdict(list)
    for purchase in purchases:
        age = ages.get(purchase.customer)
        bands[int(age // 10 * 10) if age is not None and 0 <= age < 120 else -1].append(
            purchase
        )
    for band, band_purchases in bands.items():
        yield from _build_ranked_rows(
            band, _trend_scores(band_purchases, purchases[-1].week)
        )


def recommendation_exposure(data_dir):
    all_recs = list(
        map(_TrendModel(_load_purchases(data_dir)).listed, _ids(data_dir, "audience"))
    )
    catalog = _ids(data_dir, "articles", "article_id")
    for article in catalog.union(*all_recs):
        matches = [recs for recs in all_recs if article in recs]
        slot_count = sum(recs.count(article) for recs in matches)
        top_rank_count = sum(recs[0] == article for recs in matches)
        yield article, article in catalog, len(
            matches
        ), slot_count, top_rank_count, len(matches) / len(all_recs)


def crosstab(data_dir):
    statuses = _load_customer_attribute(data_dir, "club_member_status")
    index_names = {
        row["article_id"]: row["index_name"]
        for row in read_table_rows(data_dir, "articles")
    }
    rows = read_table_rows(data_dir, "purchases")
    cells = [
        (statuses.get(row["customer_id"]), index_names.get(row["article_id"]))
        for row in rows
    ]
    cells = [cell for cell in cells if None not in cell]
    row_totals, column_totals = map(Counter, zip(*cells))
    for a, b in product(row_totals, column_totals):
        yield a, b, cells.count((a, b)), row_totals[a] * column_totals[b] / len(cells)


def dependent_columns(data_dir):
    pairs = [
        pair
        for pair in pairwise(ARTICLE_ATTRIBUTES)
        if pair[0].endswith(("_code", "_no", "_id"))
    ]
    pairs += [
        ("index_name", "index_group_name"),
        ("department_name", "garment_group_name"),
    ]
    pairs += [
        ("product_type_name", other)
        for other in ("product_group_name", "department_name")
    ]
    for left, right in pairs:
        value_pairs = {
            (row[left], row[right]) for row in read_table_rows(data_dir, "articles")
        }
        fanouts = (
            Counter(pair[side] for pair in value_pairs if None not in pair)
            for side in (0, 1)
        )
        conflicts = [sum(count > 1 for count in fanout.values()) for fanout in fanouts]
        yield left, right, *conflicts, "_to_".join(
            "many" if n else "one" for n in conflicts[::-1]
        )


def unknown_id_audit(data_dir):
    checks = [
        (table, "customer_id", "customers") for table in ("purchases", "audience")
    ]
    checks += [
        (t, "article_id", "articles")
        for t in ("purchases", "article_vectors", "network_weights")
    ]
    for table, column, parent_table in checks:
        ids, known_ids = [
            row[column] for row in read_table_rows(data_dir, table)
        ], _ids(data_dir, parent_table, column)
        unknown_ids = [key for key in ids if key is not None and key not in known_ids]
        yield table, column, len(ids), ids.count(None), len(unknown_ids), len(
            set(unknown_ids)
        )


def purchase_worth(data_dir):
    for p, days, sales_ratio in _get_active_article_purchases(
        _load_purchases(data_dir)
    ):
        yield *p[1:], p.week, days, sales_ratio, _decay(days), sales_ratio * _decay(
            days
        )


def repurchase_gaps(data_dir):
    purchase_days = sorted(
        {(p.customer, p.article, p.day) for p in _load_purchases(data_dir)}
    )
    gaps = Counter(
        (b[2] - a[2]).days for a, b in pairwise(purchase_days) if a[:2] == b[:2]
    )
    return [(gap, count, _decay(gap)) for gap, count in gaps.items()]


def list_churn(data_dir):
    current = _TrendModel(_load_purchases(data_dir))
    previous = _TrendModel(_split_holdout(_load_purchases(data_dir))[0])
    added = (
        set(current.listed(key)) - set(previous.listed(key))
        for key in _ids(data_dir, "audience")
    )
    return Counter(map(len, added)).items()


# Strings that represent a missing value in each categorical customer column.
_BLANKS = {
    "fn": {""},
    "active": {""},
    "club_member_status": {"", "nan", "NaN"},
    "fashion_news_frequency": {"", "nan", "NaN", "None"},
}


def _column(data_dir: str, table: str, column: str) -> list:
    return [
        row[column] if row[column] == row[column] else None
        for row in read_table_rows(data_dir, table)
    ]


def _is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def profile_tables(data_dir):
    return [
        (
            table,
            column,
            dtype,
            len(values),
            len(TABLES[table]),
            values.count(None),
            len(set(values)),
        )
        for table in ("customers", "articles", "purchases")
        for column, dtype in TABLES[table].items()
        for values in [_column(data_dir, table, column)]
    ]


def table_shape(data_dir):
    return {
        (table, n_rows, n_cols)
        for table, _, _, n_rows, n_cols, *_ in profile_tables(data_dir)
    }


def null_counts(data_dir):
    return [
        (table, column, nulls)
        for table, column, *_, nulls, _ in profile_tables(data_dir)
        if nulls
    ]


def low_cardinality_columns(data_dir):
    cardinalities = (
        (table, column, count) for table, column, *_, count in profile_tables(data_dir)
    )
    return [row for row in cardinalities if row[0] != "purchases" and row[2] <= 20]


def high_cardinality_columns(data_dir):
    cardinalities = (
        (*row[:2], row[-1], row[-1] / row[3]) for row in profile_tables(data_dir)
    )
    return [row for row in cardinalities if row[0] != "purchases" and row[3] >= 0.25]


def distinct_values(data_dir):
    value_counts = {
        column: Counter(_column(data_dir, "customers", column)) for column in _BLANKS
    }
    return [
        (column, x, n, n / counts.total())
        for column, counts in value_counts.items()
        for x, n in counts.items()
    ]


def column_stats(data_dir):
    for table, column in (
        ("customers", "age"),
        ("purchases", "price"),
        ("purchases", "t_dat"),
    ):
        values = _column(data_dir, table, column)
        if column == "t_dat":
            values = [day and (day - dt.date(1970, 1, 1)).days for day in values]
        finite_values = [float(value) for value in values if _is_finite(value)]
        stats = min(finite_values), max(finite_values), fmean(finite_values)
        yield table, column, len(finite_values), len(values) - len(
            finite_values
        ), *stats


def correlated_columns(data_dir):
    features = {"age": _column(data_dir, "customers", "age")}
    for column, null_markers in _BLANKS.items():
        values = [
            "NONE" if x in null_markers else x
            for x in _column(data_dir, "customers", column)
        ]
        categories = [None, *sorted(set(values) - {None})]
        features[column] = [categories.index(value) - 1 for value in values]
    for left, right in combinations(sorted(features), 2):
        pairs = [
            xy
            for xy in zip(features[left], features[right])
            if all(map(_is_finite, xy))
        ]
        if abs(corr := correlation(*zip(*pairs))) > 0.95:
            yield left, right, corr


def interaction_stats(data_dir):
    pairs = [(p.customer, p.article) for p in _load_purchases(data_dir)]
    (n_customers, n_articles), n_rows = (len(set(ids)) for ids in zip(*pairs)), len(
        pairs
    )
    stats = (
        n_rows / n_customers,
        n_rows / n_articles,
        1 - n_rows / n_customers / n_articles,
    )
    return [(n_customers, n_articles, n_rows, len(set(pairs)), *stats)]


def tree_cv(data_dir):
    def get_features(row: dict) -> list[str]:
        columns = "club_member_status", "fashion_news_frequency"
        return [
            "NONE" if row[name] in {None, *_BLANKS[name]} else row[name]
            for name in columns
        ]

    profiles = sorted(
        read_table_rows(data_dir, "customers"), key=lambda row: row["row_no"]
    )
    samples, folds, end = (
        [(get_features(r), r["age"]) for r in profiles if _is_finite(r["age"])],
        [],
        0,
    )
    for fold in range(min(100, len(samples))):
        start, end = end, end + len(samples) // 100 + (fold < len(samples) % 100)
        train = samples[:start] + samples[end:]
        errors = [
            age - fmean([y for x, y in train if x == features] or [y for _, y in train])
            for features, age in samples[start:end]
        ]
        mse = fmean(e * e for e in errors)
        variance = pvariance([age for _, age in samples[start:end]])
        r2 = 1 - mse / variance if variance else None
        folds.append((fold, end - start, mse, fmean(map(abs, errors)), r2))
    best_folds = [
        min(
            ((round(sign * f[i], 9), f[0]) for f in folds if f[i] is not None),
            default=(),
        )
        for i, sign in ((2, 1), (3, 1), (4, -1))
    ]
    return [(*row, *(best[1:] == row[:1] for best in best_folds)) for row in folds]
