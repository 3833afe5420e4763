"""Reference SQL for the advertising fits, written for DuckDB: closed forms, no solver.

With centred training data, the least-squares / ridge coefficients solve the 3x3 system
(C + lam * diag(s^2)) w = c, where C is the population covariance of the features, c their
covariance with sales and s the sample deviations; it is solved by Cramer's rule.
"""

_FEATURES = ["TV", "radio", "newspaper"]

_DATA = """clean AS (
    SELECT DISTINCT * FROM ad_budgets
    WHERE TV IS NOT NULL AND radio IS NOT NULL AND newspaper IS NOT NULL AND sales IS NOT NULL
),
split AS (
    SELECT *, CASE WHEN CAST('0x' || substr(md5('6012:' || CAST(_c0 AS VARCHAR)), 1, 8) AS BIGINT)
                        / 4294967296.0 < 0.6 THEN 'train' ELSE 'test' END AS part
    FROM clean
)"""


def _moments(lam: str) -> str:
    f = _FEATURES
    cells = []
    for i in range(3):
        for j in range(i, 3):
            extra = f" + {lam} * var_samp({f[i]})" if i == j else ""
            cells.append(f"covar_pop({f[i]}, {f[j]}){extra} AS a{i + 1}{j + 1}")
    cells += [f"covar_pop({f[i]}, sales) AS b{i + 1}" for i in range(3)]
    cells += [f"avg({c}) AS m_{c}" for c in f] + ["avg(sales) AS m_y"]
    return "SELECT " + ", ".join(cells) + " FROM split WHERE part = 'train'"


def _det(m: list[list[str]]) -> str:
    return (f"({m[0][0]} * ({m[1][1]} * {m[2][2]} - {m[1][2]} * {m[2][1]})"
            f" - {m[0][1]} * ({m[1][0]} * {m[2][2]} - {m[1][2]} * {m[2][0]})"
            f" + {m[0][2]} * ({m[1][0]} * {m[2][1]} - {m[1][1]} * {m[2][0]}))")


_A = [["a11", "a12", "a13"], ["a12", "a22", "a23"], ["a13", "a23", "a33"]]
_B = ["b1", "b2", "b3"]


def _solution() -> str:
    cols = []
    for k in range(3):
        mk = [[_B[r] if c == k else _A[r][c] for c in range(3)] for r in range(3)]
        cols.append(f"{_det(mk)} / {_det(_A)} AS w{k + 1}")
    return ", ".join(cols)


def _fit_cte(lam: str) -> str:
    return f"""{_DATA},
mom AS ({_moments(lam)}),
fit AS (SELECT *, m_y - w1 * m_TV - w2 * m_radio - w3 * m_newspaper AS b0
        FROM (SELECT *, {_solution()} FROM mom))"""


AD_OLS_FIT_SQL = f"""WITH {_fit_cte("0.0")},
scored AS (SELECT s.part, s.sales, f.b0 + f.w1 * s.TV + f.w2 * s.radio + f.w3 * s.newspaper AS pred FROM split s, fit f)
SELECT 'TV' AS term, w1 AS value FROM fit
UNION ALL SELECT 'radio', w2 FROM fit
UNION ALL SELECT 'newspaper', w3 FROM fit
UNION ALL SELECT 'intercept', b0 FROM fit
UNION ALL SELECT 'test_rmse', sqrt(avg((sales - pred) ^ 2)) FROM scored WHERE part = 'test'
UNION ALL SELECT 'r2_train', 1 - sum((sales - pred) ^ 2) / (count(*) * var_pop(sales)) FROM scored WHERE part = 'train'"""

AD_SALES_REGRESSION_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (WITH {_fit_cte(lam)},
scored AS (SELECT s.sales, f.b0 + f.w1 * s.TV + f.w2 * s.radio + f.w3 * s.newspaper AS pred
           FROM split s, fit f WHERE s.part = 'test')
SELECT CAST({lam} AS DOUBLE) AS reg_param, b0 AS intercept, w1 AS w_tv, w2 AS w_radio, w3 AS w_newspaper,
       (SELECT sqrt(avg((sales - pred) ^ 2)) FROM scored) AS test_rmse FROM fit)"""
    for lam in ("0.0", "0.1", "0.2", "0.5")
)
