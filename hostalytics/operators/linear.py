"""Linear and logistic model summaries, term selection and fold scores from Gram matrices.

One distributed aggregate produces the Gram matrix X'X, X'y and y'y of the
model rows; every fit, standard error, information criterion and selection
step after that works on the small p x p matrix on the driver, so the data is
read once however many candidate models are compared. Logistic fits go through
the rows a few times, all candidates of a selection step together.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gram(df: DataFrame, features: list[str], target: str, by: str | None = None):
    """X'X (with intercept), X'y, y'y and n, per value of ``by`` when given."""
    cols = ["_one", *features]
    d = df.select(*(([F.col(by)] if by else [])), F.lit(1.0).alias("_one"),
                  *[F.col(f).cast("double").alias(f) for f in features], F.col(target).cast("double").alias("_y"))
    d = d.dropna()
    aggs = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    aggs += [F.sum(F.col(a) * F.col("_y")).alias(f"xy_{i}") for i, a in enumerate(cols)]
    aggs += [F.sum(F.col("_y") * F.col("_y")).alias("yy"), F.count("*").alias("n")]
    rows = (d.groupBy(by).agg(*aggs) if by else d.agg(*aggs)).collect()
    p = len(cols)
    out = {}
    for r in rows:
        xx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                xx[i, j] = xx[j, i] = r[f"xx_{i}_{j}"] or 0.0
        xy = np.array([r[f"xy_{i}"] or 0.0 for i in range(p)])
        out[r[by] if by else None] = (xx, xy, float(r["yy"] or 0.0), int(r["n"]))
    return out


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
    h = d
    for m in range(1, 300):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > 1e-300 else 1e-300
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > 1e-300 else 1e-300
        de = d * c
        h *= de
        if abs(de - 1.0) < 1e-14:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbeta) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbeta) * _betacf(b, a, 1 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of Student's t statistic."""
    if not np.isfinite(t) or df <= 0:
        return float("nan")
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


def ols_from_gram(xx: np.ndarray, xy: np.ndarray, yy: float, n: int, idx: list[int]):
    """Fit OLS on the columns ``idx`` of the Gram matrix (0 is the intercept)."""
    A = xx[np.ix_(idx, idx)]
    b = xy[idx]
    beta = np.linalg.lstsq(A, b, rcond=None)[0]
    rss = max(yy - 2 * beta @ b + beta @ A @ beta, 1e-12)
    k = len(idx)
    ybar = xy[0] / n
    sst = yy - n * ybar * ybar
    return beta, rss, k, sst


def information(rss: float, n: int, k: int) -> tuple[float, float]:
    ll = n * math.log(rss / n)
    return ll + 2 * k, ll + k * math.log(n)


def ols_summary(df: DataFrame, features: list[str], target: str, model: str = "ols") -> list[tuple]:
    """Coefficient rows (estimate, std error, t, p) and fit rows (n, r2, aic, bic) of an OLS fit."""
    xx, xy, yy, n = gram(df, features, target)[None]
    idx = list(range(len(features) + 1))
    beta, rss, k, sst = ols_from_gram(xx, xy, yy, n, idx)
    sigma2 = rss / max(n - k, 1)
    cov = sigma2 * np.linalg.pinv(xx)
    rows = []
    for i, term in enumerate(["intercept", *features]):
        se = math.sqrt(max(cov[i, i], 0.0))
        t = beta[i] / se if se > 0 else float("nan")
        rows.append((model, "coef", term, float(beta[i]), float(se), float(t), float(t_two_sided_p(t, n - k))))
    aic, bic = information(rss, n, k)
    for name, val in [("n", float(n)), ("r2", 1 - rss / sst if sst > 0 else float("nan")), ("aic", aic), ("bic", bic)]:
        rows.append((model, "fit", name, float(val), None, None, None))
    return rows


def select_terms(df: DataFrame, features: list[str], target: str, method: str = "stepwise",
                 criterion: str = "aic") -> list[tuple]:
    """Greedy forward, backward or stepwise selection of terms by AIC or BIC on one Gram matrix.

    Forward adds the best term on a strict gain; backward drops a term when the
    criterion is no worse; stepwise adds like forward and then drops terms that
    make it better. A dropped term never returns.
    """
    xx, xy, yy, n = gram(df, features, target)[None]
    pick = 0 if criterion == "aic" else 1

    def crit(terms):
        idx = [0] + [features.index(t) + 1 for t in terms]
        _, rss, k, _ = ols_from_gram(xx, xy, yy, n, idx)
        return information(rss, n, k)[pick]

    steps = []
    if method == "backward":
        cur = list(features)
        best = crit(cur)
        steps.append((method, 0, "start", None, best))
        while cur:
            cands = sorted((crit([t for t in cur if t != d]), d) for d in cur)
            c, d = cands[0]
            if c <= best:
                cur.remove(d)
                best = c
                steps.append((method, len(steps), "drop", d, c))
            else:
                break
        return steps
    cur, dropped = [], set()
    best = crit(cur)
    steps.append((method, 0, "start", None, best))
    while True:
        pool = [t for t in features if t not in cur and t not in dropped]
        if not pool:
            break
        c, a = sorted((crit(cur + [t]), t) for t in pool)[0]
        if c >= best:
            break
        cur.append(a)
        best = c
        steps.append((method, len(steps), "add", a, c))
        if method == "stepwise" and len(cur) > 1:
            while True:
                c2, d = sorted((crit([t for t in cur if t != d]), d) for d in cur)[0]
                if c2 < best:
                    cur.remove(d)
                    dropped.add(d)
                    best = c2
                    steps.append((method, len(steps), "drop", d, c2))
                else:
                    break
    return steps


def fold_r2(df: DataFrame, features: list[str], target: str, fold_col: str) -> list[tuple]:
    """R-squared of each fold for OLS trained on the other folds; training Gram = total - fold."""
    per = gram(df, features, target, by=fold_col)
    tot_xx = sum(v[0] for v in per.values())
    tot_xy = sum(v[1] for v in per.values())
    tot_yy = sum(v[2] for v in per.values())
    tot_n = sum(v[3] for v in per.values())
    idx = list(range(len(features) + 1))
    out = []
    for f in sorted(per):
        xx, xy, yy, n = per[f]
        beta, _, _, _ = ols_from_gram(tot_xx - xx, tot_xy - xy, tot_yy - yy, tot_n - n, idx)
        sse = yy - 2 * beta @ xy + beta @ xx @ beta
        sst = yy - (xy[0] ** 2) / n
        out.append(("ols", int(f), "r2", float(1 - sse / sst) if sst > 0 else None))
    return out


def logistic_summary(df: DataFrame, features: list[str], label: str, model: str = "logit") -> list[tuple]:
    """L2 logistic fit (penalty 1 on the summed loss) with standard errors from the penalised Hessian.

    The fit runs in MLlib; one more aggregate over the rows gives X'VX and the
    log-likelihoods. AIC and BIC count every coefficient plus the intercept.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    d = df.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("label")).dropna()
    n = d.count()
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(d)
    fit = LogisticRegression(labelCol="label", regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
                             maxIter=200, tol=1e-10).fit(vec)
    b0 = float(fit.intercept)
    b = [float(x) for x in fit.coefficients]
    cols = [F.lit(1.0)] + [F.col(f) for f in features]
    eta = F.lit(b0)
    for f, bi in zip(features, b):
        eta = eta + F.lit(bi) * F.col(f)
    p = 1 / (1 + F.exp(-eta))
    v = p * (1 - p)
    k = len(cols)
    aggs = [F.sum(v * cols[i] * cols[j]).alias(f"h_{i}_{j}") for i in range(k) for j in range(i, k)]
    eps = F.lit(1e-15)
    ll = F.sum(F.col("label") * F.log(F.greatest(p, eps)) + (1 - F.col("label")) * F.log(F.greatest(1 - p, eps)))
    r = d.agg(*aggs, ll.alias("ll"), F.avg("label").alias("rate")).first()
    h = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            h[i, j] = h[j, i] = r[f"h_{i}_{j}"] or 0.0
    h[1:, 1:] += np.eye(k - 1)
    cov = np.linalg.pinv(h)
    beta = [b0] + b
    rows = []
    for i, term in enumerate(["intercept", *features]):
        se = math.sqrt(max(cov[i, i], 0.0))
        z = beta[i] / se if se > 0 else float("nan")
        p_val = math.erfc(abs(z) / math.sqrt(2)) if np.isfinite(z) else None
        rows.append((model, "coef", term, float(beta[i]), float(se), float(z), p_val))
    rate = r["rate"]
    ll_fit = float(r["ll"])
    ll0 = n * (rate * math.log(rate) + (1 - rate) * math.log(1 - rate)) if 0 < rate < 1 else float("nan")
    for name, val in [("n", float(n)), ("log_likelihood", ll_fit), ("aic", -2 * ll_fit + 2 * k),
                      ("bic", -2 * ll_fit + k * math.log(n)), ("pseudo_r2", 1 - ll_fit / ll0 if ll0 else float("nan"))]:
        rows.append((model, "fit", name, float(val), None, None, None))
    return rows


def drop_one_importance(df: DataFrame, features: list[str], target: str) -> list[tuple]:
    """Loss of R-squared when each term is left out of the OLS fit, from sub-blocks of one Gram matrix."""
    xx, xy, yy, n = gram(df, features, target)[None]
    full = list(range(len(features) + 1))
    _, rss, _, sst = ols_from_gram(xx, xy, yy, n, full)
    r2 = 1 - rss / sst if sst > 0 else float("nan")
    out = []
    for i, f in enumerate(features):
        idx = [j for j in full if j != i + 1]
        _, rss_i, _, _ = ols_from_gram(xx, xy, yy, n, idx)
        r2_i = 1 - rss_i / sst if sst > 0 else float("nan")
        out.append((f, float(r2), float(r2_i), float(r2 - r2_i)))
    return out


def _logit_fits(rows: DataFrame, label: str, starts: list[dict[str, float]]) -> list[tuple[float, dict[str, float]]]:
    """Log-likelihood and coefficients of L2 logistic fits, found by Newton steps from the coefficients in ``starts``.

    Each start names the terms of its fit; "" is the intercept. Every pass over the rows
    serves all the fits, and each task returns only sums. The penalty is half the sum of
    squared coefficients on the summed log-loss, without the intercept.
    """
    terms = sorted({t for start in starts for t in start if t})
    places = [[["", *terms].index(t) for t in start] for start in starts]

    def summed(trials: list[np.ndarray]) -> list[tuple[float, np.ndarray, np.ndarray]]:
        """Log-likelihood, its slopes and its curvature at the trial coefficients of each fit."""
        def task_sums(batches):
            total = 0.0
            for part in batches:
                x_all, y = np.column_stack([np.ones(len(part)), part[terms].to_numpy()]), part[label].to_numpy()
                found = []
                for place, beta in zip(places, trials):
                    x = x_all[:, place]
                    eta = x @ beta
                    small = np.exp(-np.abs(eta))
                    p = np.where(eta >= 0, 1.0, small) / (1 + small)
                    found += [[np.sum(y * eta - np.maximum(eta, 0) - np.log1p(small))], x.T @ (y - p), ((x.T * (p * (1 - p))) @ x).ravel()]
                total = total + np.concatenate(found)
            if np.ndim(total):
                yield pd.DataFrame({"sums": [total]})

        total = np.sum([r.sums for r in rows.select(label, *terms).mapInPandas(task_sums, "sums array<double>").collect()], axis=0)
        out = []
        for k in map(len, places):
            own, total = total[:1 + k + k * k], total[1 + k + k * k:]
            out.append((float(own[0]), own[1:1 + k], own[1 + k:].reshape(k, k)))
        return out

    penalised = [np.array([float(t != "") for t in start]) for start in starts]
    best = [(-math.inf, -math.inf, np.array(list(start.values()))) for start in starts]  # penalised and plain log-likelihood, coefficients
    steps = [np.zeros(len(start)) for start in starts]
    while any(step is not None for step in steps):
        trials = [at if step is None else at + step for (_, _, at), step in zip(best, steps)]
        for i, (loglik, slopes, curvature) in enumerate(summed(trials)):
            if steps[i] is None:
                continue
            value = loglik - penalised[i] @ trials[i] ** 2 / 2
            if value < best[i][0]:  # the step went too far
                steps[i] = steps[i] / 2 if np.abs(steps[i]).max() > 1e-12 else None
                continue
            best[i] = (value, loglik, trials[i])
            slopes = slopes - penalised[i] * trials[i]
            step = np.linalg.solve(curvature + np.diag(penalised[i]), slopes)
            steps[i] = step if slopes @ step > 1e-9 * abs(value) else None
    return [(loglik, dict(zip(start, at.tolist()))) for start, (_, loglik, at) in zip(starts, best)]


MISSING_LEVEL = "sin dato"


def logistic_term_importance(df: DataFrame, numeric: list[str], categorical: list[str], label: str) -> list[tuple]:
    """(term, pseudo R-squared of all terms, without the term, loss) of an L2 logistic model, refitted without each term.

    A categorical term has a 0/1 column for each level but the first in order; null
    is a level of its own. The penalty is half the sum of squared coefficients on
    the summed log-loss. Nothing is returned if the label has one value.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array
    levels = [F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LEVEL)).alias(c) for c in categorical]
    rows = df.select(*(F.col(c).cast("double").alias(c) for c in numeric), *levels, F.col(label).cast("double").alias("_label")).dropna()
    rows = rows.groupBy(*rows.columns).agg(F.count("*").cast("double").alias("_rows")).cache()
    known = rows.agg(F.sum("_rows"), F.sum(F.col("_rows") * F.col("_label")), *(F.array_sort(F.collect_set(c)) for c in categorical)).first()
    total, positive = known[0] or 0.0, known[1] or 0.0
    if not 0 < positive < total:
        return []
    columns = {c: [F.col(c)] for c in numeric}
    columns |= {c: [(F.col(c) == level).cast("double") for level in own[1:]] for c, own in zip(categorical, known[2:])}
    base = positive * math.log(positive / total) + (total - positive) * math.log(1 - positive / total)

    def pseudo_r2(terms: list[str]) -> float:
        inputs = [column.alias(f"x{i}") for i, column in enumerate(c for term in terms for c in columns[term])]
        if not inputs:
            return 0.0
        data = VectorAssembler(inputCols=[f"x{i}" for i in range(len(inputs))], outputCol="features").transform(rows.select("_label", "_rows", *inputs))
        fit = LogisticRegression(labelCol="_label", weightCol="_rows", regParam=1.0 / total, standardization=False, maxIter=200, tol=1e-9).fit(data)
        chance = F.get(vector_to_array("probability"), F.col("_label").cast("int"))
        return 1 - fit.transform(data).select((F.col("_rows") * F.log(F.greatest(chance, F.lit(1e-300)))).alias("ll")).agg(F.sum("ll")).first()[0] / base

    terms = [*numeric, *categorical]
    full = pseudo_r2(terms)
    without = {t: pseudo_r2([other for other in terms if other != t]) if columns[t] else full for t in terms}
    rows.unpersist()
    return [(t, full, without[t], full - without[t]) for t in terms]


def select_logistic(df: DataFrame, features: list[str], label: str, method: str = "forward", criterion: str = "aic",
                    add_margin: float = 3.0, drop_margin: float = 10.0) -> list[tuple]:
    """Greedy selection of logistic terms by AIC or BIC; all candidates of a step are fitted together on cached rows.

    Forward adds the best term when it improves the criterion by more than
    ``add_margin``; backward drops the cheapest term when that costs at most
    ``drop_margin``. The criterion counts every coefficient plus the intercept.
    """
    data = df.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias(label)).dropna().cache()
    n, positive = data.agg(F.count("*"), F.sum(label)).first()
    if not n:
        data.unpersist()
        return []

    def crit(candidates: dict[str | None, list[str]], start: dict[str, float]) -> tuple[float, str | None, dict[str, float]]:
        """The best criterion, the term whose change gives it, and the coefficients; fits begin at those in ``start``."""
        starts = [{t: start.get(t, 0.0) for t in ("", *terms)} for terms in candidates.values()]
        fits = _logit_fits(data, label, starts) if 0 < positive < n else [(0.0, own) for own in starts]  # a label with one value is certain
        weight = 2 if criterion == "aic" else math.log(n)
        return min(((-2 * ll + weight * len(own), term, own) for term, (ll, own) in zip(candidates, fits)), key=lambda found: found[:2])

    cur = list(features) if method == "backward" else []
    best, _, at = crit({None: cur}, {"": math.log(positive / (n - positive)) if 0 < positive < n else 0.0})
    steps = [(method, 0, "start", None, best)]
    if method == "backward":
        while cur:
            c, d, found = crit({x: [t for t in cur if t != x] for x in cur}, at)
            if c - best > drop_margin:
                break
            cur.remove(d)
            best, at = c, found
            steps.append((method, len(steps), "drop", d, c))
    else:
        while len(cur) < len(features):
            c, a, found = crit({t: [*cur, t] for t in features if t not in cur}, at)
            if best - c <= add_margin:
                break
            cur.append(a)
            best, at = c, found
            steps.append((method, len(steps), "add", a, c))
    data.unpersist()
    return steps


def stratified_folds(df: DataFrame, key: str, label: str, n_folds: int) -> DataFrame:
    """Add ``_fold`` (from 0): each label's rows are cut at the quantiles of their own key hashes, so all folds have its share."""
    df = df.withColumn("_hash", F.xxhash64(key).cast("double"))
    cuts = df.groupBy(label).agg(F.percentile_approx("_hash", [i / n_folds for i in range(1, n_folds)], 10000).alias("_cuts"))
    fold = F.size(F.filter("_cuts", lambda cut: cut < F.col("_hash")))
    return df.join(F.broadcast(cuts), label).withColumn("_fold", fold).drop("_hash", "_cuts")  # one row a label
