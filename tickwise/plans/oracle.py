"""Reference SQL (DuckDB dialect) stating what each job returns, written
independently of the Spark plans: recursive CTEs for the exponential
averages, brute-force self-joins for forward peaks and as-of lookups. The
tables are expected as views named like the stored tables.
"""

from __future__ import annotations


def _pandas_alpha(alpha: float) -> float:
    """The smoothing weight pandas actually applies for ``alpha`` (it converts
    through the centre of mass), so the recursion below matches bit for bit."""
    com = (1.0 - alpha) / alpha
    return 1.0 / (1.0 + com)


def _d(x: float) -> str:
    return f"CAST({x!r} AS DOUBLE)"


def _ema_cte(name: str, src: str, x: str, alpha: float) -> str:
    """Recursive exponential average of ``src.x`` per ticker in row order: NULL
    inputs repeat the average and lower the weight of the old value."""
    a = _pandas_alpha(alpha)
    f = 1.0 - a
    return f"""
{name}(ticker, rn, y, w, n) AS (
  SELECT ticker, rn, {x}, CAST(1.0 AS DOUBLE), CASE WHEN {x} IS NULL THEN 0 ELSE 1 END FROM {src} WHERE rn = 1
  UNION ALL
  SELECT c.ticker, c.rn,
    CASE WHEN p.y IS NULL THEN c.{x}
         WHEN c.{x} IS NULL THEN p.y
         WHEN p.y = c.{x} THEN p.y
         ELSE ((p.w * {_d(f)}) * p.y + {_d(a)} * c.{x}) / ((p.w * {_d(f)}) + {_d(a)}) END,
    CASE WHEN p.y IS NULL THEN CAST(1.0 AS DOUBLE) WHEN c.{x} IS NULL THEN p.w * {_d(f)} ELSE CAST(1.0 AS DOUBLE) END,
    p.n + CASE WHEN c.{x} IS NULL THEN 0 ELSE 1 END
  FROM {name} p JOIN {src} c ON c.ticker = p.ticker AND c.rn = p.rn + 1)"""


CLEAN_SELECT = """
  SELECT ticker, bar_date, close, high, low, open, volume, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, bar_date
          ORDER BY source_file, close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                   open DESC NULLS LAST, volume DESC NULLS LAST) AS rn_
        FROM bar_history) t WHERE rn_ = 1"""

CLEAN_CTE = "\nclean AS (" + CLEAN_SELECT + ")"

BARS_CTE = """
bars AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS rn,
         (high + low + close) / 3 AS tp,
         close - lag(close) OVER (PARTITION BY ticker ORDER BY bar_date) AS chg
  FROM clean),
moves AS (
  SELECT ticker, rn,
         CASE WHEN chg IS NULL THEN NULL WHEN chg > 0 THEN chg ELSE 0.0 END AS gain,
         CASE WHEN chg IS NULL THEN NULL WHEN chg < 0 THEN -chg ELSE 0.0 END AS loss
  FROM bars)"""

CLEAN_BARS_CTE = CLEAN_CTE + "," + BARS_CTE

SMOOTHED_CTE = (
    _ema_cte("ema_fast", "bars", "close", 2.0 / 13.0) + "," +
    _ema_cte("ema_slow", "bars", "close", 2.0 / 27.0) + "," +
    """
macd_in AS (
  SELECT f.ticker, f.rn, f.y - s.y AS macd FROM ema_fast f JOIN ema_slow s USING (ticker, rn)),""" +
    _ema_cte("ema_signal", "macd_in", "macd", 2.0 / 10.0) + "," +
    _ema_cte("ema_gain", "moves", "gain", 1.0 / 14.0) + "," +
    _ema_cte("ema_loss", "moves", "loss", 1.0 / 14.0) + "," + """
smoothed AS (
  SELECT m.ticker, m.rn, m.macd, s.y AS macd_signal,
         CASE WHEN g.n < 14 OR l.n < 14 THEN NULL
              WHEN l.y = 0 AND g.y > 0 THEN 100.0
              WHEN l.y = 0 THEN NULL
              ELSE 100.0 - 100.0 / (1.0 + g.y / l.y) END AS rsi
  FROM macd_in m JOIN ema_signal s USING (ticker, rn) JOIN ema_gain g USING (ticker, rn)
       JOIN ema_loss l USING (ticker, rn))""")

WINDOWS = """
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date),
       w14 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW),
       run AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

NATIVE_CTE = """
admv AS (
  SELECT ticker, rn, volume,
    CASE WHEN volume IS NOT NULL THEN
      coalesce(CASE WHEN high <> low THEN ((close - low) - (high - close)) / (high - low) END, 0.0) * volume END AS mv
  FROM bars),
ad_run(ticker, rn, s) AS (
  SELECT ticker, rn, mv FROM admv WHERE rn = 1
  UNION ALL
  SELECT c.ticker, c.rn, CASE WHEN c.mv IS NULL THEN p.s WHEN p.s IS NULL THEN c.mv ELSE p.s + c.mv END
  FROM ad_run p JOIN admv c ON c.ticker = p.ticker AND c.rn = p.rn + 1),
flows AS (
  SELECT *,
    CASE WHEN tp > lag(tp) OVER (PARTITION BY ticker ORDER BY bar_date) THEN tp * volume ELSE 0.0 END AS pos_f,
    CASE WHEN tp < lag(tp) OVER (PARTITION BY ticker ORDER BY bar_date) THEN tp * volume ELSE 0.0 END AS neg_f,
    CASE WHEN rn = 1 THEN coalesce(volume, 0)
         WHEN close > lag(close) OVER (PARTITION BY ticker ORDER BY bar_date) THEN coalesce(volume, 0)
         WHEN close < lag(close) OVER (PARTITION BY ticker ORDER BY bar_date) THEN -coalesce(volume, 0)
         ELSE 0 END AS obv_step,
    coalesce(CASE WHEN high <> low THEN ((close - low) - (high - close)) / (high - low) END, 0.0) AS ad_mult
  FROM bars),
native AS (
  SELECT ticker, bar_date, rn, close, high, low, open, volume, tp,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma50,
    CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma200,
    CASE WHEN count(high) OVER w14 = 14 THEN max(high) OVER w14 END AS hh,
    CASE WHEN count(low) OVER w14 = 14 THEN min(low) OVER w14 END AS ll,
    CASE WHEN count(pos_f) OVER w14 = 14 THEN sum(pos_f) OVER w14 END AS pos_sum,
    CASE WHEN count(neg_f) OVER w14 = 14 THEN sum(neg_f) OVER w14 END AS neg_sum,
    CASE WHEN count(tp) OVER w20 = 20 AND max(tp) OVER w20 <> min(tp) OVER w20 THEN list(tp) OVER w20 END AS tps,
    CAST(sum(obv_step) OVER run AS DOUBLE) AS obv,
    CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS vol_mean20
  FROM flows
""" + WINDOWS + """),
ind AS (
  SELECT n.ticker, n.bar_date, n.rn, n.close, n.high, n.low, n.open, n.volume,
    n.sma20, n.sma50, n.sma200, s.macd, s.macd_signal, s.rsi,
    CASE WHEN n.hh <> n.ll THEN -100.0 * (n.hh - n.close) / (n.hh - n.ll) END AS williams_r,
    CASE WHEN n.neg_sum <> 0 THEN 100.0 - 100.0 / (1.0 + n.pos_sum / n.neg_sum) END AS mfi,
    (n.tp - list_sum(n.tps) / 20) / (0.015 * (list_sum(list_transform(n.tps, lambda x: abs(x - list_sum(n.tps) / 20))) / 20))
      AS cci,
    n.obv, CASE WHEN n.volume IS NOT NULL THEN a.s END AS ad_line, n.vol_mean20,
    coalesce(n.volume > 1.5 * n.vol_mean20, false) AS surge
  FROM native n JOIN smoothed s USING (ticker, rn) JOIN ad_run a USING (ticker, rn)),
prev AS (
  SELECT *,
    lag(rsi) OVER (PARTITION BY ticker ORDER BY bar_date) AS rsi_prev,
    lag(macd) OVER (PARTITION BY ticker ORDER BY bar_date) AS macd_prev,
    lag(williams_r) OVER (PARTITION BY ticker ORDER BY bar_date) AS williams_r_prev,
    lag(cci) OVER (PARTITION BY ticker ORDER BY bar_date) AS cci_prev,
    lag(obv) OVER (PARTITION BY ticker ORDER BY bar_date) AS obv_prev,
    lag(ad_line) OVER (PARTITION BY ticker ORDER BY bar_date) AS ad_line_prev
  FROM ind),
flags AS (
  SELECT *,
    coalesce(rsi >= 55 AND rsi > rsi_prev, false) AS f_rsi,
    coalesce(williams_r >= -22 AND williams_r > williams_r_prev, false) AS f_wr,
    coalesce(macd - macd_signal > 0 AND macd > macd_prev, false) AS f_macd,
    coalesce(cci > -200 AND cci < 200, false) AS f_cci
  FROM prev),
tiers AS (
  SELECT *,
    CAST(f_rsi AS INT) + CAST(f_wr AS INT) + CAST(f_macd AS INT) AS condition_count,
    CASE CAST(f_rsi AS INT) + CAST(f_wr AS INT) + CAST(f_macd AS INT)
      WHEN 3 THEN 'Diamond Pick' WHEN 2 THEN 'Golden Pick' WHEN 1 THEN 'Silver Pick' ELSE 'None' END AS tier,
    concat_ws(', ', CASE WHEN f_rsi THEN 'RSI >= 55 & Increasing' END,
                    CASE WHEN f_wr THEN 'Williams %R >= -22 & Increasing' END,
                    CASE WHEN f_macd THEN 'MACD > Signal & Increasing' END,
                    CASE WHEN f_cci THEN 'CCI within thresholds' END) AS conditions
  FROM flags),
signals AS (
  SELECT *,
    CASE WHEN coalesce(macd > macd_signal AND macd > 0, false)
              AND (coalesce(cci > -200 AND cci < 200, false) OR coalesce(obv > obv_prev, false) OR surge) THEN
      CASE WHEN coalesce(rsi >= 55 AND rsi <= 60 AND williams_r >= -22 AND williams_r <= -16, false) THEN 1
           WHEN coalesce(rsi > 60 AND rsi <= 65 AND williams_r > -20 AND williams_r <= -9, false) THEN 2
           WHEN coalesce(rsi > 65 AND rsi <= 70 AND williams_r > -16 AND williams_r <= -2, false) THEN 3 END
    END AS signal_no
  FROM tiers),
starts AS (
  SELECT ticker, min(bar_date) AS start_date FROM ind
  WHERE sma200 IS NOT NULL AND rsi IS NOT NULL AND mfi IS NOT NULL AND macd IS NOT NULL
    AND williams_r IS NOT NULL AND cci IS NOT NULL
  GROUP BY ticker),
peak_hi AS (
  SELECT b.ticker, b.bar_date, max(n.high) AS fwd_high
  FROM clean b JOIN clean n ON n.ticker = b.ticker AND n.bar_date > b.bar_date
       AND n.bar_date <= b.bar_date + 5 AND n.high IS NOT NULL
  GROUP BY b.ticker, b.bar_date),
peaks AS (
  SELECT p.ticker, p.bar_date, p.fwd_high, min(n.bar_date) AS fwd_date
  FROM peak_hi p JOIN clean n ON n.ticker = p.ticker AND n.bar_date > p.bar_date
       AND n.bar_date <= p.bar_date + 5 AND n.high = p.fwd_high
  GROUP BY p.ticker, p.bar_date, p.fwd_high),
peaked AS (
  SELECT c.ticker, c.bar_date, c.close, k.fwd_high,
    CASE WHEN c.close <> 0 THEN k.fwd_high END AS peak_price,
    CASE WHEN c.close <> 0 AND k.fwd_high IS NOT NULL THEN k.fwd_date END AS peak_date,
    CASE WHEN c.close <> 0 THEN (k.fwd_high - c.close) / c.close * 100 END AS return_pct
  FROM clean c LEFT JOIN peaks k USING (ticker, bar_date))"""

BASE = "WITH RECURSIVE " + CLEAN_BARS_CTE + "," + SMOOTHED_CTE + "," + NATIVE_CTE


def _over_series(series_sql: str) -> str:
    """The indicator chain over another bar series: ``series_sql`` must yield a
    CTE body with ``ticker`` (a composite series key), bar_date and values."""
    return ("WITH RECURSIVE clean AS (" + series_sql + ")," + BARS_CTE + "," + SMOOTHED_CTE + "," + NATIVE_CTE)


# Landed lines typed: date text with a stated offset is moved to UTC before the date is taken.
def _num(c: str) -> str:
    return f"CASE WHEN isfinite(try_cast(trim({c}) AS DOUBLE)) THEN try_cast(trim({c}) AS DOUBLE) END"


LANDED_SELECT = f"""
SELECT file_path, landed_at, line_no,
  regexp_replace(regexp_extract(file_path, '[^/]*$'), '[.]csv$', '') AS ticker,
  CASE WHEN regexp_matches(trim(price), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$')
       THEN CAST(try_cast(trim(price) AS TIMESTAMPTZ) AS DATE)
       ELSE CAST(try_cast(trim(price) AS TIMESTAMP) AS DATE) END AS bar_date,
  {_num("close")} AS close, {_num("high")} AS high, {_num("low")} AS low, {_num("open")} AS open,
  CASE WHEN {_num("volume")} = floor({_num("volume")}) AND abs({_num("volume")}) < 9.2e18
       THEN CAST({_num("volume")} AS BIGINT) END AS volume,
  price, close AS close_text
FROM bar_landings WHERE price IS NULL OR price NOT IN ('Ticker', 'Date')"""

_FRESH = """
landed AS (""" + LANDED_SELECT + """),
fresh AS (
  SELECT DISTINCT ticker, bar_date,
    first_value(close IGNORE NULLS) OVER o AS close, first_value(high IGNORE NULLS) OVER o AS high,
    first_value(low IGNORE NULLS) OVER o AS low, first_value(open IGNORE NULLS) OVER o AS open,
    first_value(volume IGNORE NULLS) OVER o AS volume
  FROM landed WHERE bar_date IS NOT NULL
  WINDOW o AS (PARTITION BY ticker, bar_date ORDER BY landed_at DESC, file_path DESC, line_no DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
stored AS (
  SELECT source_file, ticker, bar_date, close, high, low, open, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, ticker, bar_date ORDER BY close DESC NULLS LAST,
           high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) AS r_
    FROM bar_history) t WHERE r_ = 1),
listed AS (
  SELECT DISTINCT h.source_file, m.basket, m.ticker
  FROM (SELECT DISTINCT source_file FROM bar_history) h
  JOIN basket_members m ON m.basket = regexp_extract(h.source_file, '^history/(.+)[.]csv$', 1)),
refreshed AS (
  SELECT source_file, ticker, bar_date,
    coalesce(f.close, s.close) AS close, coalesce(f.high, s.high) AS high, coalesce(f.low, s.low) AS low,
    coalesce(f.open, s.open) AS open, coalesce(f.volume, s.volume) AS volume
  FROM stored s
  FULL OUTER JOIN (SELECT l.source_file, f.* FROM fresh f JOIN listed l USING (ticker)) f
    USING (source_file, ticker, bar_date))"""

BASKET_SERIES = """
  SELECT l.basket || '|' || r.ticker AS ticker, r.bar_date, r.close, r.high, r.low, r.open, r.volume,
         r.source_file
  FROM refreshed r JOIN (SELECT DISTINCT source_file, basket, ticker FROM listed) l USING (source_file, ticker)"""

_BASKET_BASE = _over_series("SELECT * FROM (WITH" + _FRESH + BASKET_SERIES + ") q")

FILE_SERIES = """
  SELECT source_file || '|' || ticker AS ticker, bar_date, close, high, low, open, volume, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, ticker, bar_date ORDER BY close DESC NULLS LAST,
        high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST) AS r_
        FROM bar_history) t WHERE r_ = 1"""

_FILE_BASE = _over_series(FILE_SERIES)

GRADE = """
  count(*) AS total_picks, count_if(return_pct > 0) AS winning_picks, count_if(return_pct <= 0) AS losing_picks,
  count_if(return_pct > 0) / count(*) * 100 AS win_rate, count_if(return_pct <= 0) / count(*) * 100 AS loss_rate,
  coalesce(avg(CASE WHEN return_pct > 0 THEN return_pct END), 0.0) AS avg_win,
  coalesce(avg(CASE WHEN return_pct <= 0 THEN return_pct END), 0.0) AS avg_loss,
  avg(return_pct) AS avg_return"""

PICKS_CTE = """,
picks AS (
  SELECT t.ticker, t.bar_date, t.tier, t.condition_count, t.conditions, t.close, t.rsi, t.macd, t.macd_signal,
         t.williams_r, t.cci, p.peak_price, p.peak_date, p.return_pct
  FROM tiers t JOIN starts s USING (ticker) JOIN peaked p USING (ticker, bar_date)
  WHERE t.bar_date > s.start_date AND t.tier <> 'None')"""

TRIGGERS_CTE = """,
trimmed AS (
  SELECT s.*, st.start_date,
    CASE WHEN count(*) OVER v20 = 20 THEN avg(s.volume) OVER v20 END AS bt_mean
  FROM signals s JOIN starts st USING (ticker) WHERE s.bar_date >= st.start_date
  WINDOW v20 AS (PARTITION BY s.ticker ORDER BY s.bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
bt AS (
  SELECT t.*, p.fwd_high,
    CASE WHEN coalesce(macd > macd_signal AND macd > 0, false)
              AND (coalesce(cci > -200 AND cci < 200, false) OR coalesce(obv > obv_prev, false)
                   OR coalesce(volume > 1.5 * bt_mean, false)) THEN
      CASE WHEN coalesce(rsi >= 55 AND rsi <= 60 AND williams_r >= -22 AND williams_r <= -16, false) THEN 'signal_1'
           WHEN coalesce(rsi > 60 AND rsi <= 65 AND williams_r > -20 AND williams_r <= -9, false) THEN 'signal_2'
           WHEN coalesce(rsi > 65 AND rsi <= 70 AND williams_r > -16 AND williams_r <= -2, false) THEN 'signal_3' END
    END AS signal
  FROM trimmed t JOIN peaked p USING (ticker, bar_date)
  WHERE t.bar_date > t.start_date AND rsi_prev IS NOT NULL AND macd_prev IS NOT NULL
    AND williams_r_prev IS NOT NULL AND cci_prev IS NOT NULL),
triggers AS (
  SELECT signal, ticker, bar_date, close, coalesce(fwd_high > close, false) AS won FROM bt WHERE signal IS NOT NULL),
sigperf AS (
  SELECT signal, ticker, count(*) AS total_triggers, count_if(won) AS winning_triggers,
         count_if(won) / count(*) * 100 AS win_pct
  FROM triggers GROUP BY signal, ticker
  UNION ALL
  SELECT n.signal, s.ticker, 0, 0, 0.0
  FROM starts s, (VALUES ('signal_1'), ('signal_2'), ('signal_3')) n(signal)
  WHERE n.signal NOT IN (SELECT signal FROM triggers))"""

COMMON_CTE = """,
calendar AS (
  SELECT DISTINCT bar_date AS cal_date FROM clean WHERE bar_date >= (SELECT max(start_date) FROM starts)),
grid AS (
  SELECT c.cal_date, b.ticker, max(b.bar_date) AS asof_date
  FROM calendar c JOIN clean b ON b.bar_date <= c.cal_date
  GROUP BY c.cal_date, b.ticker HAVING count(*) >= 2),
grid2 AS (
  SELECT g.cal_date, g.ticker, g.asof_date, max(b.bar_date) AS prev_date
  FROM grid g JOIN clean b ON b.ticker = g.ticker AND b.bar_date < g.asof_date
  GROUP BY g.cal_date, g.ticker, g.asof_date),
cpicks0 AS (
  SELECT g.cal_date, g.ticker, t.close,
    CAST(t.f_rsi AS INT) + CAST(t.f_wr AS INT) + CAST(t.f_macd AS INT) + CAST(t.f_cci AS INT) AS condition_count
  FROM grid2 g JOIN tiers t ON t.ticker = g.ticker AND t.bar_date = g.asof_date),
cpeak_hi AS (
  SELECT p.cal_date, p.ticker, max(n.high) AS hi
  FROM cpicks0 p JOIN clean n ON n.ticker = p.ticker AND n.bar_date > p.cal_date
       AND n.bar_date <= p.cal_date + 5 AND n.high IS NOT NULL
  GROUP BY p.cal_date, p.ticker),
cpeaks AS (
  SELECT h.cal_date, h.ticker, h.hi, min(n.bar_date) AS hi_date
  FROM cpeak_hi h JOIN clean n ON n.ticker = h.ticker AND n.bar_date > h.cal_date
       AND n.bar_date <= h.cal_date + 5 AND n.high = h.hi
  GROUP BY h.cal_date, h.ticker, h.hi),
cpicks AS (
  SELECT p.cal_date, p.ticker,
    CASE WHEN p.condition_count >= 3 THEN 'Diamond Pick' WHEN p.condition_count = 2 THEN 'Golden Pick'
         ELSE 'Silver Pick' END AS tier,
    p.condition_count, p.close,
    CASE WHEN p.close <> 0 THEN k.hi END AS peak_price,
    CASE WHEN p.close <> 0 AND k.hi IS NOT NULL THEN k.hi_date END AS peak_date,
    CASE WHEN p.close <> 0 THEN (k.hi - p.close) / p.close * 100 END AS return_pct
  FROM cpicks0 p LEFT JOIN cpeaks k USING (cal_date, ticker)
  WHERE p.condition_count >= 1)"""

MERGE_HISTORY_SOURCES_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT ticker, bar_date, close, high, low, open, volume, source_file FROM clean"""

BAR_HISTORY_PROFILE_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT ticker) AS tickers, min(bar_date) AS first_date,
       max(bar_date) AS last_date
FROM bar_history GROUP BY ROLLUP (source_file)"""

BASKET_UNIVERSE_SQL = """
SELECT basket, ticker, CAST(row_number() OVER (PARTITION BY basket ORDER BY ticker) AS INT) AS position
FROM (SELECT DISTINCT basket, ticker FROM basket_members) t"""

TRAILING_PERIOD_BARS_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT ticker, bar_date, close, high, low, open, volume FROM clean
WHERE ticker IN (SELECT ticker FROM basket_members WHERE basket = (SELECT min(basket) FROM basket_members))
  AND bar_date > (SELECT max(bar_date) FROM clean) - 400 AND bar_date <= (SELECT max(bar_date) FROM clean)"""

COMPUTE_INDICATORS_SQL = BASE + """
SELECT ticker, bar_date, close, high, low, open, volume, sma20, sma50, sma200, macd, macd_signal, rsi, williams_r,
       mfi, cci, obv, ad_line FROM ind"""

MOVING_AVERAGES_SQL = BASE + "\nSELECT ticker, bar_date, sma20, sma50, sma200 FROM ind"
MACD_LINES_SQL = BASE + "\nSELECT ticker, bar_date, macd, macd_signal, macd - macd_signal AS macd_hist FROM ind"
RSI_SERIES_SQL = BASE + "\nSELECT ticker, bar_date, rsi FROM ind"
WILLIAMS_R_SERIES_SQL = BASE + "\nSELECT ticker, bar_date, williams_r FROM ind"
MFI_SERIES_SQL = BASE + "\nSELECT ticker, bar_date, mfi FROM ind"
CCI_SERIES_SQL = BASE + "\nSELECT ticker, bar_date, cci FROM ind"
OBV_SERIES_SQL = BASE + "\nSELECT ticker, bar_date, obv FROM ind"
AD_LINE_SERIES_SQL = BASE + "\nSELECT ticker, bar_date, ad_line FROM ind"
VOLUME_SURGE_FLAGS_SQL = BASE + "\nSELECT ticker, bar_date, vol_mean20, surge FROM ind"

INDICATOR_ZONE_LABELS_SQL = BASE + """
SELECT ticker, bar_date,
  CASE WHEN rsi IS NULL THEN NULL WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold' ELSE 'neutral' END
    AS rsi_zone,
  CASE WHEN mfi IS NULL THEN NULL WHEN mfi > 80 THEN 'overbought' WHEN mfi < 20 THEN 'oversold' ELSE 'neutral' END
    AS mfi_zone,
  CASE WHEN williams_r IS NULL THEN NULL WHEN williams_r > -20 THEN 'overbought' WHEN williams_r < -80 THEN 'oversold'
       ELSE 'neutral' END AS wr_zone,
  CASE WHEN cci IS NULL THEN NULL WHEN cci > 200 THEN 'overbought' WHEN cci < -200 THEN 'oversold' ELSE 'neutral' END
    AS cci_zone,
  CASE WHEN macd > 0 THEN 'positive' WHEN macd < 0 THEN 'negative' WHEN macd = 0 THEN 'zero' END AS macd_zone
FROM ind"""

FORWARD_PEAK_RETURNS_SQL = BASE + """
SELECT ticker, bar_date, close, peak_price, peak_date, return_pct FROM peaked"""

MOMENTUM_FLAGS_SQL = BASE + """
SELECT ticker, bar_date, rsi_prev, macd_prev, williams_r_prev, cci_prev, f_rsi, f_wr, f_macd, f_cci FROM flags"""

STRICT_SCREEN_SQL = BASE + """
SELECT ticker, bar_date, close, rsi, williams_r, macd, macd_signal, cci FROM flags
WHERE f_rsi AND f_wr AND f_macd AND f_cci"""

TIER_BY_ROW_SQL = BASE + """
SELECT ticker, bar_date, condition_count, tier, conditions FROM tiers"""

TIER_WITH_CCI_BY_ROW_SQL = BASE + """
SELECT ticker, bar_date, condition_count, CASE WHEN condition_count >= 3 THEN 'Diamond Pick'
  WHEN condition_count = 2 THEN 'Golden Pick' WHEN condition_count = 1 THEN 'Silver Pick' ELSE 'None' END AS tier
FROM (SELECT ticker, bar_date,
        CAST(f_rsi AS INT) + CAST(f_wr AS INT) + CAST(f_macd AS INT) + CAST(f_cci AS INT) AS condition_count
      FROM flags) t"""

COMPOUND_SIGNAL_FLAGS_SQL = BASE + """
SELECT ticker, bar_date, 'Signal ' || signal_no AS signal, close FROM signals WHERE signal_no IS NOT NULL"""

LAST_TWO_BARS_SQL = BASE + """
SELECT ticker, bar_date, recency, close, rsi, macd, macd_signal, williams_r, cci FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS INT) AS recency FROM ind) t
WHERE recency <= 2"""

_LATEST = """,
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS r_ FROM signals) t
  WHERE r_ = 1)"""

LATEST_SHORTLIST_SQL = BASE + _LATEST + """
SELECT ticker, bar_date, close, rsi, macd, macd_signal, williams_r, cci, rsi_prev, macd_prev, williams_r_prev,
       cci_prev, condition_count, tier, conditions
FROM latest WHERE tier <> 'None'"""

LATEST_SIGNAL_CHECK_SQL = BASE + _LATEST + """
SELECT ticker, bar_date, CASE WHEN signal_no IS NOT NULL THEN 'Signal ' || signal_no
  WHEN rn < 2 THEN 'Not enough data for signal check' ELSE 'None of the new signals triggered' END AS signal_status
FROM latest WHERE tier <> 'None'"""

LATEST_INDICATOR_ROWS_SQL = BASE + _LATEST + """
SELECT ticker, bar_date, close, rsi, macd, williams_r, sma20, sma50, sma200, ad_line FROM latest"""

BACKTEST_START_DATES_SQL = BASE + "\nSELECT ticker, start_date FROM starts"

WARMUP_TRIMMED_INDICATORS_SQL = BASE + """
SELECT i.ticker, i.bar_date, close, rsi, williams_r, macd, macd_signal, cci, obv, sma200, mfi
FROM ind i JOIN starts s ON s.ticker = i.ticker AND i.bar_date >= s.start_date"""

HISTORICAL_PICKS_SQL = BASE + PICKS_CTE + "\nSELECT * FROM picks"

PICK_PERFORMANCE_SQL = BASE + PICKS_CTE + """
SELECT ticker, tier, CAST(year(bar_date) AS INT) AS year, """ + GRADE + """
FROM picks GROUP BY ticker, tier, year(bar_date)"""

SIGNAL_TRIGGERS_SQL = BASE + TRIGGERS_CTE + "\nSELECT signal, ticker, bar_date, close, won FROM triggers"

SIGNAL_PERFORMANCE_SQL = BASE + TRIGGERS_CTE + "\nSELECT * FROM sigperf"

DAILY_TIER_RETURNS_SQL = BASE + PICKS_CTE + """
SELECT bar_date,
  coalesce(avg(CASE WHEN tier = 'Diamond Pick' THEN return_pct END), 0.0) AS diamond,
  coalesce(avg(CASE WHEN tier = 'Golden Pick' THEN return_pct END), 0.0) AS golden,
  coalesce(avg(CASE WHEN tier = 'Silver Pick' THEN return_pct END), 0.0) AS silver
FROM picks GROUP BY bar_date"""

COMMON_BACKTEST_CALENDAR_SQL = BASE + COMMON_CTE + "\nSELECT cal_date FROM calendar"

ASOF_BAR_GRID_SQL = BASE + COMMON_CTE + "\nSELECT cal_date, ticker, asof_date, prev_date FROM grid2"

HISTORICAL_PICKS_COMMON_START_SQL = BASE + COMMON_CTE + """
SELECT cal_date, ticker, tier, condition_count, close, peak_price, peak_date, return_pct FROM cpicks"""

PICK_PERFORMANCE_SETS_SQL = BASE + COMMON_CTE + """
SELECT CASE grouping(ticker, tier) WHEN 2 THEN 'tier' WHEN 1 THEN 'ticker' ELSE 'ticker_tier' END AS grouping,
       ticker, tier, """ + GRADE + """
FROM cpicks GROUP BY GROUPING SETS ((tier), (ticker), (ticker, tier))"""

LOOKBACK_CLOSES_SQL = "WITH " + CLEAN_BARS_CTE + """,
ranked AS (
  SELECT ticker, bar_date, close, row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS n
  FROM clean WHERE close IS NOT NULL)
SELECT ticker, max(CASE WHEN n = 1 THEN bar_date END) AS latest_date,
  max(CASE WHEN n = 1 THEN close END) AS close_1, max(CASE WHEN n = 2 THEN close END) AS close_2,
  max(CASE WHEN n = 7 THEN close END) AS close_7, max(CASE WHEN n = 30 THEN close END) AS close_30,
  max(CASE WHEN n = 90 THEN close END) AS close_90, max(CASE WHEN n = 180 THEN close END) AS close_180,
  max(CASE WHEN n = 365 THEN close END) AS close_365
FROM ranked GROUP BY ticker HAVING count(*) >= 365"""

LATEST_HOLDINGS_SNAPSHOT_SQL = """
SELECT h.account_id, h.file_name, h.snapshot_date, h.instrument, h.quantity, h.avg_cost, h.invested
FROM holdings_snapshots h
WHERE h.file_name = (SELECT max(x.file_name) FROM holdings_snapshots x WHERE x.account_id = h.account_id)"""

_SCD_VERSIONS = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id
            ORDER BY load_timestamp DESC, name DESC NULLS LAST, address DESC NULLS LAST, phone DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY customer_id) AS n
  FROM customer_loads),
sup AS (SELECT * FROM v WHERE rn > 1)"""

SUPERSEDED_VERSIONS_SQL = _SCD_VERSIONS + """
SELECT customer_id, name, address, phone, load_timestamp FROM sup"""

SCD_STAMP_CURRENT_SQL = _SCD_VERSIONS + """
SELECT c.customer_id, c.name, c.address, c.phone, c.load_timestamp,
  CASE WHEN s.customer_id IS NOT NULL THEN CAST(s.load_timestamp AS DATE) ELSE c.start_date END AS start_date,
  CASE WHEN s.customer_id IS NOT NULL THEN NULL ELSE c.end_date END AS end_date,
  CASE WHEN s.customer_id IS NOT NULL THEN true ELSE c.is_current END AS is_current
FROM customer_current c LEFT JOIN (SELECT * FROM v WHERE rn = 2) s USING (customer_id)"""

SCD_HISTORY_VERSIONS_SQL = _SCD_VERSIONS + """
SELECT customer_id, name, address, phone, load_timestamp, CAST(load_timestamp AS DATE) AS start_date,
  CAST(lead(CAST(load_timestamp AS DATE)) OVER (PARTITION BY customer_id ORDER BY rn DESC) - 1 AS DATE) AS end_date,
  false AS is_current
FROM sup"""

SCD_SINGLE_VERSIONS_SQL = _SCD_VERSIONS + """
SELECT customer_id, name, address, phone, load_timestamp, CAST(load_timestamp AS DATE) AS start_date,
  CAST(NULL AS DATE) AS end_date, true AS is_current
FROM v WHERE n = 1"""

SCD2_LOAD_COMPAT_SQL = f"""
SELECT * FROM ({SCD_STAMP_CURRENT_SQL}) a
UNION ALL SELECT * FROM ({SCD_HISTORY_VERSIONS_SQL}) b
UNION ALL SELECT * FROM ({SCD_SINGLE_VERSIONS_SQL}) c"""

SCD2_LOAD_STANDARD_SQL = """
WITH d AS (SELECT DISTINCT * FROM customer_loads),
o AS (
  SELECT *, lead(CAST(load_timestamp AS DATE)) OVER (PARTITION BY customer_id
        ORDER BY load_timestamp, name NULLS FIRST, address NULLS FIRST, phone NULLS FIRST) AS nxt
  FROM d)
SELECT customer_id, name, address, phone, load_timestamp, CAST(load_timestamp AS DATE) AS start_date,
  CASE WHEN nxt IS NOT NULL THEN greatest(CAST(nxt - 1 AS DATE), CAST(load_timestamp AS DATE)) END AS end_date,
  nxt IS NULL AS is_current
FROM o
UNION ALL
SELECT * FROM customer_current WHERE customer_id NOT IN (SELECT customer_id FROM customer_loads)"""

_TRADE_COLS = ("trade_id", "account_id", "ticker", "trade_date", "side", "quantity", "price", "order_ref", "note")


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _table_text(c: str) -> str:
    if c == "trade_date":
        return _strip(f"strftime({c}, '%Y-%m-%d')")
    if c == "price":
        return _strip(f"CASE WHEN {c} = floor({c}) AND abs({c}) < 1e7 THEN printf('%.1f', {c}) "
                      f"ELSE CAST({c} AS VARCHAR) END")
    return _strip(f"CAST({c} AS VARCHAR)")


def _file_text(c: str) -> str:
    return _strip(f"CASE WHEN {c} IN ('NULL', 'null', '') THEN NULL ELSE {c} END")


_COUNTS = (
    "WITH s AS (SELECT " + ", ".join(f"{_table_text(c)} AS {c}" for c in _TRADE_COLS) + ", 0 AS side_ FROM trade_ledger"
    " UNION ALL SELECT " + ", ".join(f"{_file_text(c)} AS {c}" for c in _TRADE_COLS) + ", 1 AS side_ FROM trade_extract),"
    " k AS (SELECT " + ", ".join(_TRADE_COLS) + ", count_if(side_ = 0) AS t, count_if(side_ = 1) AS f FROM s GROUP BY ALL)")

TABLE_MINUS_FILE_SQL = _COUNTS + " SELECT " + ", ".join(_TRADE_COLS) + " FROM k WHERE t = 1 AND f = 0"
TABLE_MINUS_FILE_SUBTRACT_SQL = _COUNTS + " SELECT " + ", ".join(_TRADE_COLS) + " FROM k WHERE t >= 1 AND f = 0"
TABLE_MINUS_FILE_EXCEPT_ALL_SQL = _COUNTS + (
    " SELECT " + ", ".join(_TRADE_COLS) + " FROM k, range(CAST(t - f AS BIGINT)) r WHERE t > f")
RECONCILE_FILE_TO_TABLE_SQL = _COUNTS + (
    " SELECT " + ", ".join(_TRADE_COLS) + ", CAST(t AS BIGINT) AS table_count, CAST(f AS BIGINT) AS file_count,"
    " CASE WHEN f = 0 THEN 'table_only' WHEN t = 0 THEN 'file_only' ELSE 'both' END AS found_in"
    " FROM k WHERE t <> f")

RECONCILE_DIFFERENCE_COUNTS_SQL = f"""
SELECT found_in, count(*) AS distinct_rows, sum(table_count) AS table_rows, sum(file_count) AS file_rows
FROM ({RECONCILE_FILE_TO_TABLE_SQL}) d GROUP BY found_in"""

INGEST_BAR_EXPORTS_SQL = "SELECT * FROM (" + LANDED_SELECT + ") t"

LANDING_REJECTS_SQL = """
SELECT file_path, landed_at, line_no, ticker, price, close_text,
  CASE WHEN bar_date IS NULL THEN 'bad_date' ELSE 'bad_close' END AS reason
FROM (""" + LANDED_SELECT + ") t WHERE bar_date IS NULL OR close IS NULL"

LATEST_LANDED_BARS_SQL = """
SELECT ticker, bar_date, close, high, low, open, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, bar_date ORDER BY landed_at DESC, file_path DESC,
         line_no DESC) AS r_
  FROM (""" + LANDED_SELECT + """) t WHERE bar_date IS NOT NULL) u WHERE r_ = 1"""

REFRESH_BAR_HISTORY_SQL = "WITH " + _FRESH + """
SELECT source_file, ticker, bar_date, close, high, low, open, volume FROM refreshed"""

_BASKET_LATEST = """,
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS r_ FROM signals) t
  WHERE r_ = 1)"""

SHORTLIST_BY_BASKET_SQL = _BASKET_BASE + _BASKET_LATEST + """
SELECT split_part(ticker, '|', 1) AS basket, split_part(ticker, '|', 2) AS ticker, bar_date, close,
       condition_count, tier, conditions
FROM latest WHERE tier <> 'None'"""

MULTI_BASKET_SIGNAL_CHECK_SQL = _BASKET_BASE + _BASKET_LATEST + """
SELECT split_part(ticker, '|', 1) AS basket, split_part(ticker, '|', 2) AS ticker, bar_date,
  CASE WHEN signal_no IS NOT NULL THEN 'Signal ' || signal_no
       WHEN rn < 2 THEN 'Not enough data for signal check' ELSE 'None of the new signals triggered' END
    AS signal_status
FROM latest WHERE tier <> 'None'"""

PICK_PERFORMANCE_BY_BASKET_SQL = _BASKET_BASE + PICKS_CTE + """
SELECT split_part(ticker, '|', 1) AS basket, split_part(ticker, '|', 2) AS ticker, tier,
       CAST(year(bar_date) AS INT) AS year, """ + GRADE + """
FROM picks GROUP BY ticker, tier, year(bar_date)"""

SIGNAL_PERFORMANCE_BY_BASKET_SQL = _BASKET_BASE + TRIGGERS_CTE.replace(
    "  SELECT n.signal, s.ticker, 0, 0, 0.0\n  FROM starts s, (VALUES ('signal_1'), ('signal_2'), ('signal_3')) n(signal)\n"
    "  WHERE n.signal NOT IN (SELECT signal FROM triggers))",
    "  SELECT n.signal, s.ticker, 0, 0, 0.0\n  FROM starts s, (VALUES ('signal_1'), ('signal_2'), ('signal_3')) n(signal)\n"
    "  WHERE NOT EXISTS (SELECT 1 FROM triggers t WHERE t.signal = n.signal\n"
    "                    AND split_part(t.ticker, '|', 1) = split_part(s.ticker, '|', 1)))") + """
SELECT split_part(ticker, '|', 1) AS basket, signal, split_part(ticker, '|', 2) AS ticker, total_triggers,
       winning_triggers, win_pct
FROM sigperf"""

_BACKFILL = _FILE_BASE + """,
merged AS (
  SELECT * FROM (
    SELECT split_part(ticker, '|', 2) AS tk, split_part(ticker, '|', 1) AS src, bar_date, rsi, williams_r, macd,
           macd_signal, cci,
           row_number() OVER (PARTITION BY split_part(ticker, '|', 2), bar_date
                              ORDER BY split_part(ticker, '|', 1)) AS r_
    FROM ind) t WHERE r_ = 1),
mprev AS (
  SELECT *, lag(rsi) OVER m AS rsi_prev, lag(williams_r) OVER m AS williams_r_prev, lag(macd) OVER m AS macd_prev
  FROM merged WINDOW m AS (PARTITION BY tk ORDER BY bar_date)),
backfill AS (
  SELECT tk AS ticker, bar_date,
    CAST(coalesce(rsi >= 55 AND rsi > rsi_prev, false) AS INT)
      + CAST(coalesce(williams_r >= -22 AND williams_r > williams_r_prev, false) AS INT)
      + CAST(coalesce(macd - macd_signal > 0 AND macd > macd_prev, false) AS INT) AS condition_count
  FROM mprev),
btiers AS (
  SELECT ticker, bar_date, condition_count,
    CASE condition_count WHEN 3 THEN 'Diamond Pick' WHEN 2 THEN 'Golden Pick' WHEN 1 THEN 'Silver Pick'
         ELSE 'None' END AS tier
  FROM backfill)"""

BACKFILL_TIER_HISTORY_SQL = _BACKFILL + "\nSELECT ticker, bar_date, tier, condition_count FROM btiers"

TIER_TRANSITION_COUNTS_SQL = _BACKFILL + """,
pairs AS (SELECT ticker, lag(tier) OVER (PARTITION BY ticker ORDER BY bar_date) AS a, tier AS b FROM btiers)
SELECT ticker,
  count_if(a = 'None' AND b = 'Silver Pick') AS none_to_silver,
  count_if(a = 'None' AND b = 'Golden Pick') AS none_to_golden,
  count_if(a = 'None' AND b = 'Diamond Pick') AS none_to_diamond,
  count_if(a = 'Silver Pick' AND b = 'Golden Pick') AS silver_to_golden,
  count_if(a = 'Silver Pick' AND b = 'Diamond Pick') AS silver_to_diamond,
  count_if(a = 'Golden Pick' AND b = 'Diamond Pick') AS golden_to_diamond
FROM pairs GROUP BY ticker"""

LATEST_DATE_CANDIDATES_SQL = _BACKFILL + """
SELECT ticker, bar_date, tier FROM btiers
WHERE bar_date = (SELECT max(bar_date) FROM btiers) AND tier <> 'None'"""

HOLDINGS_REPORT_SQL = "WITH latest_h AS (" + LATEST_HOLDINGS_SNAPSHOT_SQL + "), look AS (" + \
    LOOKBACK_CLOSES_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1) + ") q" + """)
SELECT h.account_id, h.instrument, h.quantity, h.avg_cost, h.invested, round(l.close_1, 2) AS today_close,
  """ + ",\n  ".join(f"round(CASE WHEN l.close_{n} <> 0 THEN (l.close_1 - l.close_{n}) / l.close_{n} * 100 END, 2)"
                     f" AS pct_{n}" for n in (2, 7, 30, 90, 180, 365)) + """,
  CASE WHEN h.invested > 0 THEN round((l.close_1 * h.quantity - h.invested) / h.invested * 100, 2) ELSE 0.0 END
    AS gain_pct,
  CASE WHEN h.invested > 0 THEN printf('%.2f', round(h.invested, 2)) || '(' ||
       printf('%.2f', round((l.close_1 * h.quantity - h.invested) / h.invested * 100, 2)) || '%)'
       ELSE '0.0(0.0%)' END AS invested_label
FROM latest_h h JOIN look l ON h.instrument || '.NS' = l.ticker"""

CUMULATIVE_TIER_RETURNS_SQL = BASE + PICKS_CTE + """,
daily AS (
  SELECT bar_date,
    coalesce(avg(CASE WHEN tier = 'Diamond Pick' THEN return_pct END), 0.0) AS diamond,
    coalesce(avg(CASE WHEN tier = 'Golden Pick' THEN return_pct END), 0.0) AS golden,
    coalesce(avg(CASE WHEN tier = 'Silver Pick' THEN return_pct END), 0.0) AS silver
  FROM picks GROUP BY bar_date),
long AS (
  SELECT tier, bar_date, r, row_number() OVER (PARTITION BY tier ORDER BY bar_date) AS k FROM (
    SELECT 'diamond' AS tier, bar_date, diamond AS r FROM daily UNION ALL
    SELECT 'golden', bar_date, golden FROM daily UNION ALL SELECT 'silver', bar_date, silver FROM daily) u),
growth(tier, k, bar_date, g) AS (
  SELECT tier, k, bar_date, 1 + r / 100 FROM long WHERE k = 1
  UNION ALL
  SELECT c.tier, c.k, c.bar_date, p.g * (1 + c.r / 100) FROM growth p JOIN long c ON c.tier = p.tier AND c.k = p.k + 1)
SELECT tier, bar_date, g AS growth FROM growth"""

REPLACE_TIER_HISTORY_SQL = BASE + "\nSELECT ticker, bar_date, tier FROM tiers"

PUBLISH_SHORTLIST_SERIES_SQL = BASE + _LATEST + """
SELECT (SELECT max(bar_date) FROM bar_history) AS run_date, replace(l.tier, ' ', '_') AS tier_dir, i.ticker,
       i.bar_date, i.close, i.sma20, i.sma50, i.sma200, i.macd, i.macd_signal, i.rsi, i.williams_r, i.mfi, i.cci,
       i.obv, i.ad_line
FROM ind i JOIN latest l ON l.ticker = i.ticker AND l.tier <> 'None'"""

BACKTEST_RESULTS_SQL = BASE + PICKS_CTE + TRIGGERS_CTE + _LATEST + """,
pp AS (SELECT ticker, tier, CAST(year(bar_date) AS INT) AS year, """ + GRADE + """
       FROM picks GROUP BY ticker, tier, year(bar_date))
SELECT (SELECT max(bar_date) FROM bar_history) AS run_date, 'Original Picks' AS metric_type, ticker, tier, year,
       CAST(NULL AS VARCHAR) AS signal, total_picks, winning_picks, losing_picks, win_rate, loss_rate, avg_win,
       avg_loss, avg_return, CAST(NULL AS BIGINT) AS total_triggers, CAST(NULL AS BIGINT) AS winning_triggers,
       CAST(NULL AS DOUBLE) AS win_pct
FROM pp WHERE ticker IN (SELECT ticker FROM latest WHERE tier <> 'None')
UNION ALL
SELECT (SELECT max(bar_date) FROM bar_history), 'New Signals', ticker, NULL, NULL, signal, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, total_triggers, winning_triggers, win_pct
FROM sigperf WHERE ticker IN (SELECT ticker FROM latest WHERE tier <> 'None')"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    [f"SELECT 'table' AS origin, '{c}' AS column_name, count({c}) AS non_null, "
     f"'{t}' AS data_type FROM trade_ledger"
     for c, t in zip(_TRADE_COLS, ("bigint", "bigint", "string", "date", "string", "bigint", "double", "string",
                                   "string"))]
    + [f"SELECT 'file', '{c}', count_if({c} IS NOT NULL AND {c} NOT IN ('NULL', 'null', '')), 'string' "
       f"FROM trade_extract" for c in _TRADE_COLS])

RECONCILE_DRILL_DOWN_SQL = _COUNTS + """,
wanted AS (SELECT DISTINCT trade_id FROM k WHERE t <> f AND trade_id IS NOT NULL)
SELECT CASE side_ WHEN 0 THEN 'table' ELSE 'file' END AS origin, """ + ", ".join(_TRADE_COLS) + """
FROM s WHERE trade_id IN (SELECT trade_id FROM wanted)"""

# Clean series keyed 'CLEAN|ticker' and per-file series keyed 'file|ticker' share one indicator chain.
_BOTH_SERIES = ("SELECT 'CLEAN|' || ticker AS ticker, bar_date, close, high, low, open, volume, source_file FROM ("
                + CLEAN_SELECT + ") c UNION ALL " + FILE_SERIES)

_SCOPED_TRIGGERS = TRIGGERS_CTE.replace(
    "  WHERE n.signal NOT IN (SELECT signal FROM triggers))",
    "  WHERE NOT EXISTS (SELECT 1 FROM triggers t WHERE t.signal = n.signal\n"
    "                    AND split_part(t.ticker, '|', 1) = split_part(s.ticker, '|', 1)))")

_CONTEXT = _over_series(_BOTH_SERIES) + PICKS_CTE + _SCOPED_TRIGGERS + _LATEST + """,
shortlisted AS (SELECT ticker FROM latest WHERE tier <> 'None' AND ticker LIKE 'CLEAN|%'),
pp AS (
  SELECT split_part(ticker, '|', 2) AS tk, tier AS r_tier, CAST(year(bar_date) AS INT) AS year, """ + GRADE + """
  FROM picks WHERE ticker IN (SELECT ticker FROM shortlisted) GROUP BY ticker, tier, year(bar_date)),
merged AS (
  SELECT * FROM (
    SELECT split_part(ticker, '|', 2) AS tk, bar_date, rsi, williams_r, macd, macd_signal,
           row_number() OVER (PARTITION BY split_part(ticker, '|', 2), bar_date
                              ORDER BY split_part(ticker, '|', 1)) AS r_
    FROM ind WHERE ticker NOT LIKE 'CLEAN|%') t WHERE r_ = 1),
mprev AS (
  SELECT *, lag(rsi) OVER m AS rsi_prev, lag(williams_r) OVER m AS williams_r_prev, lag(macd) OVER m AS macd_prev
  FROM merged WINDOW m AS (PARTITION BY tk ORDER BY bar_date)),
btiers AS (
  SELECT tk AS ticker, bar_date,
    CASE CAST(coalesce(rsi >= 55 AND rsi > rsi_prev, false) AS INT)
         + CAST(coalesce(williams_r >= -22 AND williams_r > williams_r_prev, false) AS INT)
         + CAST(coalesce(macd - macd_signal > 0 AND macd > macd_prev, false) AS INT)
      WHEN 3 THEN 'Diamond Pick' WHEN 2 THEN 'Golden Pick' WHEN 1 THEN 'Silver Pick' ELSE 'None' END AS tier
  FROM mprev),
cands AS (SELECT ticker, tier FROM btiers WHERE bar_date = (SELECT max(bar_date) FROM btiers) AND tier <> 'None'),
pairs AS (SELECT ticker, lag(tier) OVER (PARTITION BY ticker ORDER BY bar_date) AS a, tier AS b FROM btiers),
trans AS (
  SELECT ticker,
    count_if(a = 'None' AND b = 'Silver Pick') AS none_to_silver, count_if(a = 'None' AND b = 'Golden Pick') AS none_to_golden,
    count_if(a = 'None' AND b = 'Diamond Pick') AS none_to_diamond,
    count_if(a = 'Silver Pick' AND b = 'Golden Pick') AS silver_to_golden,
    count_if(a = 'Silver Pick' AND b = 'Diamond Pick') AS silver_to_diamond,
    count_if(a = 'Golden Pick' AND b = 'Diamond Pick') AS golden_to_diamond
  FROM pairs GROUP BY ticker),
newest AS (
  SELECT split_part(ticker, '|', 2) AS tk, close, rsi, macd, williams_r, sma20, sma50, sma200, ad_line, ad_line_prev
  FROM latest WHERE ticker LIKE 'CLEAN|%'),
chosen AS (
  SELECT * FROM (
    SELECT c.ticker, p.win_rate, p.avg_win,
           row_number() OVER (PARTITION BY c.ticker ORDER BY (p.r_tier = c.tier) DESC, p.year DESC, p.r_tier) AS r_
    FROM cands c JOIN pp p ON p.tk = c.ticker) t WHERE r_ = 1),
context AS (
  SELECT c.ticker, c.tier, t.none_to_silver, t.none_to_golden, t.none_to_diamond, t.silver_to_golden,
         t.silver_to_diamond, t.golden_to_diamond, n.close, n.rsi, n.macd, n.williams_r, n.sma20, n.sma50,
         n.sma200, n.ad_line, n.ad_line_prev, n.tk IS NOT NULL AS has_ind, h.win_rate, h.avg_win,
         h.ticker IS NOT NULL AS has_result
  FROM cands c LEFT JOIN trans t USING (ticker) LEFT JOIN newest n ON n.tk = c.ticker
       LEFT JOIN chosen h ON h.ticker = c.ticker)"""

CANDIDATE_CONTEXT_SQL = _CONTEXT + """
SELECT ticker, tier, none_to_silver, none_to_golden, none_to_diamond, silver_to_golden, silver_to_diamond,
       golden_to_diamond, close, rsi, macd, williams_r, sma20, sma50, sma200, ad_line, win_rate, avg_win
FROM context"""

CANDIDATE_SCREEN_FLAGS_SQL = _CONTEXT + """
SELECT ticker, tier, coalesce(tier = 'Diamond Pick' AND williams_r > -20, false) AS reject,
  coalesce(tier IN ('Silver Pick', 'Golden Pick') AND win_rate > 60
           AND coalesce(none_to_silver, 0) + coalesce(none_to_golden, 0) + coalesce(none_to_diamond, 0)
               + coalesce(silver_to_golden, 0) + coalesce(silver_to_diamond, 0) + coalesce(golden_to_diamond, 0) > 0
           AND close > sma200 AND ad_line > ad_line_prev, false) AS favour
FROM context"""


def _two(c: str) -> str:
    return f"coalesce(printf('%.2f', round(CAST({c} AS DECIMAL(38, 10)), 2)), 'N/A')"


CANDIDATE_BRIEFING_SQL = _CONTEXT + """
SELECT ticker, tier AS category,
  CASE WHEN has_ind THEN 'Price: ' || """ + _two("close") + " || ', RSI: ' || " + _two("rsi") + \
    " || ', MACD: ' || " + _two("macd") + " || ', WM%R: ' || " + _two("williams_r") + \
    " || ', SMA20: ' || " + _two("sma20") + " || ', SMA50: ' || " + _two("sma50") + \
    " || ', SMA200: ' || " + _two("sma200") + " || ', A/D Line: ' || " + _two("ad_line") + """ ELSE 'N/A' END
    AS indicators,
  CASE WHEN has_result THEN 'Win Rate: ' || """ + _two("win_rate") + " || '%, Avg Win Return: ' || " + \
    _two("avg_win") + """ || '%' ELSE 'N/A' END AS backtest
FROM context"""

# The streaming refresh ends where the batch upsert over all landings does.
INCREMENTAL_BAR_REFRESH_SQL = REFRESH_BAR_HISTORY_SQL

STREAMING_TIER_REFRESH_SQL = _over_series(
    "SELECT * FROM (WITH" + _FRESH + """
  SELECT source_file || '|' || ticker AS ticker, bar_date, close, high, low, open, volume, source_file
  FROM refreshed) q""") + """
SELECT split_part(ticker, '|', 1) AS source_file, split_part(ticker, '|', 2) AS ticker, bar_date, condition_count,
       tier
FROM tiers"""


def oracle_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "merge_history_sources": MERGE_HISTORY_SOURCES_SQL,
        "bar_history_profile": BAR_HISTORY_PROFILE_SQL,
        "basket_universe": BASKET_UNIVERSE_SQL,
        "trailing_period_bars": TRAILING_PERIOD_BARS_SQL,
        "compute_indicators": COMPUTE_INDICATORS_SQL,
        "moving_averages": MOVING_AVERAGES_SQL,
        "macd_lines": MACD_LINES_SQL,
        "rsi_series": RSI_SERIES_SQL,
        "williams_r_series": WILLIAMS_R_SERIES_SQL,
        "mfi_series": MFI_SERIES_SQL,
        "cci_series": CCI_SERIES_SQL,
        "obv_series": OBV_SERIES_SQL,
        "ad_line_series": AD_LINE_SERIES_SQL,
        "volume_surge_flags": VOLUME_SURGE_FLAGS_SQL,
        "indicator_zone_labels": INDICATOR_ZONE_LABELS_SQL,
        "forward_peak_returns": FORWARD_PEAK_RETURNS_SQL,
        "momentum_flags": MOMENTUM_FLAGS_SQL,
        "strict_screen": STRICT_SCREEN_SQL,
        "tier_by_row": TIER_BY_ROW_SQL,
        "tier_with_cci_by_row": TIER_WITH_CCI_BY_ROW_SQL,
        "compound_signal_flags": COMPOUND_SIGNAL_FLAGS_SQL,
        "last_two_bars": LAST_TWO_BARS_SQL,
        "latest_shortlist": LATEST_SHORTLIST_SQL,
        "latest_signal_check": LATEST_SIGNAL_CHECK_SQL,
        "latest_indicator_rows": LATEST_INDICATOR_ROWS_SQL,
        "backtest_start_dates": BACKTEST_START_DATES_SQL,
        "warmup_trimmed_indicators": WARMUP_TRIMMED_INDICATORS_SQL,
        "historical_picks": HISTORICAL_PICKS_SQL,
        "pick_performance": PICK_PERFORMANCE_SQL,
        "signal_triggers": SIGNAL_TRIGGERS_SQL,
        "signal_performance": SIGNAL_PERFORMANCE_SQL,
        "daily_tier_returns": DAILY_TIER_RETURNS_SQL,
        "common_backtest_calendar": COMMON_BACKTEST_CALENDAR_SQL,
        "asof_bar_grid": ASOF_BAR_GRID_SQL,
        "historical_picks_common_start": HISTORICAL_PICKS_COMMON_START_SQL,
        "pick_performance_sets": PICK_PERFORMANCE_SETS_SQL,
        "lookback_closes": LOOKBACK_CLOSES_SQL,
        "latest_holdings_snapshot": LATEST_HOLDINGS_SNAPSHOT_SQL,
        "superseded_versions": SUPERSEDED_VERSIONS_SQL,
        "scd_stamp_current": SCD_STAMP_CURRENT_SQL,
        "scd_history_versions": SCD_HISTORY_VERSIONS_SQL,
        "scd_single_versions": SCD_SINGLE_VERSIONS_SQL,
        "scd2_load_compat": SCD2_LOAD_COMPAT_SQL,
        "scd2_load_standard": SCD2_LOAD_STANDARD_SQL,
        "table_minus_file": TABLE_MINUS_FILE_SQL,
        "table_minus_file_subtract": TABLE_MINUS_FILE_SUBTRACT_SQL,
        "table_minus_file_except_all": TABLE_MINUS_FILE_EXCEPT_ALL_SQL,
        "reconcile_file_to_table": RECONCILE_FILE_TO_TABLE_SQL,
        "reconcile_difference_counts": RECONCILE_DIFFERENCE_COUNTS_SQL,
        "ingest_bar_exports": INGEST_BAR_EXPORTS_SQL,
        "landing_rejects": LANDING_REJECTS_SQL,
        "latest_landed_bars": LATEST_LANDED_BARS_SQL,
        "refresh_bar_history": REFRESH_BAR_HISTORY_SQL,
        "shortlist_by_basket": SHORTLIST_BY_BASKET_SQL,
        "multi_basket_signal_check": MULTI_BASKET_SIGNAL_CHECK_SQL,
        "pick_performance_by_basket": PICK_PERFORMANCE_BY_BASKET_SQL,
        "signal_performance_by_basket": SIGNAL_PERFORMANCE_BY_BASKET_SQL,
        "backfill_tier_history": BACKFILL_TIER_HISTORY_SQL,
        "tier_transition_counts": TIER_TRANSITION_COUNTS_SQL,
        "latest_date_candidates": LATEST_DATE_CANDIDATES_SQL,
        "holdings_report": HOLDINGS_REPORT_SQL,
        "replace_tier_history": REPLACE_TIER_HISTORY_SQL,
        "publish_shortlist_series": PUBLISH_SHORTLIST_SERIES_SQL,
        "backtest_results": BACKTEST_RESULTS_SQL,
        "column_profile": COLUMN_PROFILE_SQL,
        "reconcile_drill_down": RECONCILE_DRILL_DOWN_SQL,
        "candidate_context": CANDIDATE_CONTEXT_SQL,
        "candidate_screen_flags": CANDIDATE_SCREEN_FLAGS_SQL,
        "candidate_briefing": CANDIDATE_BRIEFING_SQL,
        "cumulative_tier_returns": CUMULATIVE_TIER_RETURNS_SQL,
    }
