"""Plain SQL of the queries, for checking the Spark operators.

Each query is written a second time as plain SQL over the input tables
(registered as views under their table names), in a direct shape: one CTE
per step, window sums for shares, ``UNION`` where rows must be distinct.  The
tests run it in DuckDB and compare with the Spark result.  Rounding uses the
same half-away-from-zero rule as :func:`gridledger.functions.columns.round_half_away`.
"""

from __future__ import annotations

from gridledger.operators import later_sql


def _round(expr: str, digits: int) -> str:
    p = f"{10.0 ** digits!r}"
    t = f"(abs({expr}) * {p})"
    return (
        f"(sign({expr}) * (floor({t}) + CASE WHEN {t} - floor({t}) >= 0.5 THEN 1 ELSE 0 END) / {p})"
    )


def _group(utility: str, month_start: str) -> str:
    # Capacity group: utilities 1 and 2 -> 1, 4 -> 2, 3 -> 1 before 2014-05-01 and 2 from then.
    return (
        f"CASE WHEN {utility} IN (1, 2) THEN 1 WHEN {utility} = 4 THEN 2 "
        f"WHEN {utility} = 3 AND {month_start} < DATE '2014-05-01' THEN 1 "
        f"WHEN {utility} = 3 THEN 2 END"
    )


_ACTIVE = "a.go_live_date < p.next_start AND (a.cancel_date IS NULL OR a.cancel_date >= p.month_start)"

# Steps shared by the queries, in dependency order.
_STEPS = f"""
valid_lines AS (
  SELECT bill_type, year, month, charge_code, zone_id, amount FROM (
    SELECT *, count(*) OVER (PARTITION BY bill_type, year, month, charge_code, zone_id) AS n
    FROM iso_bill_lines
    WHERE bill_type IN ('I', '4Month')
      AND charge_code IN ('ANCILLARY', 'ADJUSTMENT', 'ICAP', 'ICAP_LHV', 'ENERGY')
      AND ((charge_code = 'ENERGY') = (zone_id IS NOT NULL))
  ) WHERE n = 1
),
span AS (
  SELECT min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi
  FROM (SELECT year, month FROM utility_rates UNION ALL SELECT year, month FROM valid_lines)
),
month_index AS (SELECT unnest(generate_series(lo, hi)) AS i FROM span),
periods AS (
  SELECT CAST(i // 12 AS INTEGER) AS year, CAST(i % 12 + 1 AS INTEGER) AS month,
         make_date(CAST(i // 12 AS INTEGER), CAST(i % 12 + 1 AS INTEGER), 1) AS month_start,
         CAST(make_date(CAST(i // 12 AS INTEGER), CAST(i % 12 + 1 AS INTEGER), 1) + INTERVAL 1 MONTH AS DATE) AS next_start,
         CAST(make_date(CAST(i // 12 AS INTEGER), CAST(i % 12 + 1 AS INTEGER), 1) + INTERVAL 1 MONTH - INTERVAL 1 YEAR AS DATE) AS prior_cutoff,
         make_date(CASE WHEN i % 12 + 1 >= 5 THEN CAST(i // 12 AS INTEGER) ELSE CAST(i // 12 AS INTEGER) - 1 END, 5, 1) AS cap_start,
         make_date(CASE WHEN i % 12 + 1 >= 5 THEN CAST(i // 12 AS INTEGER) ELSE CAST(i // 12 AS INTEGER) - 1 END + 1, 4, 30) AS cap_end
  FROM month_index
),
active AS (
  SELECT p.year, p.month, p.prior_cutoff, a.account_number, a.go_live_date
  FROM accounts a JOIN periods p ON {_ACTIVE}
),
cohorts AS (
  SELECT year, month, account_number,
         CASE WHEN go_live_date < prior_cutoff THEN 'Prior' ELSE 'Current Year Only' END AS status
  FROM active
),
rates AS (
  SELECT p.year, p.month, u.utility_id, r.capacity_per_kw AS capacity_rate,
         CASE WHEN u.utility_id IN (2, 3, 4)
              THEN r.merchant_per_kwh + r.supply_per_kwh + r.ancillary_per_kwh END AS adder
  FROM periods p CROSS JOIN (VALUES (1), (2), (3), (4)) u(utility_id)
  LEFT JOIN utility_rates r ON r.utility_id = u.utility_id AND r.year = p.year AND r.month = p.month
),
pool_lines AS (
  SELECT bill_type, year, month,
         max(amount) FILTER (WHERE charge_code = 'ANCILLARY') AS ancillary,
         max(amount) FILTER (WHERE charge_code = 'ADJUSTMENT') AS adjustment,
         max(amount) FILTER (WHERE charge_code = 'ICAP') AS capacity_1,
         CAST(coalesce(max(amount) FILTER (WHERE charge_code = 'ICAP_LHV'), 0) AS DECIMAL(19, 4)) AS capacity_2
  FROM valid_lines GROUP BY bill_type, year, month
),
pools AS (
  SELECT o.*, i.adjustment AS initial_adjustment
  FROM pool_lines o LEFT JOIN pool_lines i ON i.bill_type = 'I' AND i.year = o.year AND i.month = o.month
),
energy_bills AS (
  SELECT bill_type, year, month, zone_id, CAST(amount AS DOUBLE) AS zone_bill
  FROM valid_lines WHERE charge_code = 'ENERGY'
),
peak AS (
  SELECT p.year, p.month, k.account_number, k.peak_date, k.peak_hour, k.capacity_kw, k.date_start,
         k.date_end, k.import_id, {_group('a.utility_id', 'p.month_start')} AS capacity_group,
         1.0 * k.capacity_kw AS cost, a.zone_id, a.utility_id
  FROM iso_peaks k
  JOIN periods p ON k.date_start = p.cap_start AND k.date_end = p.cap_end
  JOIN accounts a ON a.account_number = k.account_number AND a.utility_id IN (1, 2, 3, 4) AND {_ACTIVE}
),
prorated AS (
  SELECT DISTINCT t.year, t.month, t.account_number, t.capacity_group, f.capacity_percent,
         t.capacity_kw * coalesce(f.capacity_percent, 1.0) AS capacity
  FROM (SELECT DISTINCT year, month, account_number, capacity_kw, capacity_group FROM peak) t
  LEFT JOIN account_factors f
    ON f.account_number = t.account_number AND f.year = t.year AND f.month = t.month
),
prior_usage AS (
  SELECT p.year, p.month, r.account_number, sum(r.usage_kwh) AS usage
  FROM meter_readings r JOIN periods p ON year(r.read_date) = p.year - 1 AND month(r.read_date) = p.month
  GROUP BY p.year, p.month, r.account_number
),
estimate AS (
  SELECT c.year, c.month, c.account_number, c.status, u.usage
  FROM cohorts c JOIN prior_usage u
    ON u.year = c.year AND u.month = c.month AND u.account_number = c.account_number
  WHERE c.status = 'Prior'
  UNION ALL
  SELECT c.year, c.month, c.account_number, c.status, m.original_kwh
  FROM cohorts c JOIN account_months m
    ON m.year = c.year - 1 AND m.month = c.month AND m.account_number = c.account_number
  WHERE c.status = 'Current Year Only'
),
billable AS (
  SELECT p.year, p.month, r.account_number, r.meter_number, r.read_date, r.hour, r.usage_kwh,
         a.utility_id, a.zone_id, a.voltage_level, a.service_class
  FROM meter_readings r
  JOIN periods p ON year(r.read_date) = p.year AND month(r.read_date) = p.month
  JOIN accounts a ON a.account_number = r.account_number
  WHERE {_ACTIVE} AND r.read_date >= a.go_live_date
),
special AS (
  SELECT b.year, b.month, b.account_number, b.meter_number, b.read_date, b.hour, b.usage_kwh,
         b.utility_id, b.zone_id, b.voltage_level,
         b.usage_kwh * coalesce(f.special_loss, 1.0) AS sl_usage
  FROM billable b LEFT JOIN account_factors f
    ON f.account_number = b.account_number AND f.year = b.year AND f.month = b.month
),
standard_v AS (
  SELECT DISTINCT s.year, s.month, s.account_number, s.meter_number, s.read_date, s.hour, s.usage_kwh,
         s.utility_id, s.zone_id, s.voltage_level, s.sl_usage * l.standard_factor AS adjusted_usage,
         l.voltage_loss
  FROM special s JOIN loss_factors l
    ON l.utility_id = s.utility_id AND l.voltage_level = s.voltage_level
   AND l.year = s.year AND l.month = s.month
),
standard AS (
  SELECT year, month, account_number, meter_number, read_date, hour, usage_kwh, utility_id, zone_id,
         voltage_level, adjusted_usage FROM standard_v
),
zone_hour AS (
  SELECT t.utility_id, t.zone_id, t.read_date, t.hour, t.zone_total, u.ufe_kwh
  FROM (
    SELECT a.utility_id, a.zone_id, r.read_date, r.hour, sum(r.usage_kwh) AS zone_total
    FROM meter_readings r JOIN accounts a ON a.account_number = r.account_number
    WHERE a.utility_id IN (2, 3, 4)
    GROUP BY a.utility_id, a.zone_id, r.read_date, r.hour
  ) t
  LEFT JOIN (
    SELECT utility_id, zone_id, price_date, hour, sum(ufe_kwh) AS ufe_kwh
    FROM subzone_hours WHERE description ILIKE 'NYISO%'
    GROUP BY utility_id, zone_id, price_date, hour
  ) u ON u.utility_id = t.utility_id AND u.zone_id = t.zone_id AND u.price_date = t.read_date
     AND u.hour = t.hour
),
flat AS (
  SELECT s.*, s.adjusted_usage * (1 + r.flat_ufe_fraction) AS ufe_usage
  FROM standard s LEFT JOIN utility_rates r
    ON r.utility_id = 1 AND r.year = s.year AND r.month = s.month
  WHERE s.utility_id = 1
),
prorata AS (
  SELECT s.*,
         s.adjusted_usage + s.adjusted_usage / NULLIF(z.zone_total, 0) * z.ufe_kwh * 1000 AS ufe_usage
  FROM standard s JOIN zone_hour z
    ON z.utility_id = s.utility_id AND z.zone_id = s.zone_id AND z.read_date = s.read_date
   AND z.hour = s.hour
  WHERE s.utility_id IN (2, 3, 4) AND z.ufe_kwh IS NOT NULL
),
settle_usage AS (SELECT * FROM flat UNION SELECT * FROM prorata),
subzone_cost AS (
  SELECT u.year, u.month, u.account_number, u.meter_number, u.read_date, u.hour, u.zone_id,
         s.subzone_id, u.ufe_usage, s.lbmp, {_round('u.ufe_usage * s.lbmp', 2)} AS hour_cost
  FROM settle_usage u JOIN subzone_hours s
    ON s.utility_id = u.utility_id AND s.zone_id = u.zone_id AND s.price_date = u.read_date
   AND s.hour = u.hour AND s.description ILIKE 'NYISO%'
),
usage_summary AS (
  SELECT g.year, g.month, g.account_number, a.description, a.zone_id,
         {_round('g.usage / 1000', 3)} AS mwh,
         {_round('g.usage / NULLIF(sum(g.usage) OVER (PARTITION BY g.year, g.month), 0)', 8)} AS usage_share,
         g.cost / 1000 AS energy_cost
  FROM (
    SELECT year, month, account_number, sum(ufe_usage) AS usage, sum(hour_cost) AS cost
    FROM subzone_cost GROUP BY year, month, account_number
  ) g JOIN accounts a ON a.account_number = g.account_number
),
tariff_hours AS (
  SELECT b.year, b.month, b.account_number, b.meter_number, b.read_date, b.hour, b.usage_kwh,
         b.utility_id, b.zone_id, b.voltage_level, b.service_class, t.rate_per_mwh,
         b.usage_kwh * t.rate_per_mwh / 1000 AS base, b.usage_kwh * r.supply_per_kwh AS supply_adjustment,
         t.mfc_f, t.mfc_c
  FROM billable b
  JOIN tariff_prices t
    ON t.utility_id = b.utility_id AND t.zone_id = b.zone_id AND t.voltage_level = b.voltage_level
   AND t.service_class = b.service_class AND t.price_date = b.read_date AND t.hour = b.hour
  LEFT JOIN utility_rates r ON r.utility_id = 1 AND r.year = b.year AND r.month = b.month
  WHERE b.utility_id = 1
),
merchant AS (
  SELECT year, month, account_number, meter_number, read_date, hour, usage_kwh, utility_id, zone_id,
         voltage_level, base, base * mfc_f + usage_kwh * mfc_c + base AS hour_cost
  FROM tariff_hours
),
tariff_cost AS (
  SELECT m.year, m.month, m.account_number, m.cost * coalesce(f.special_loss, 1.0) AS tariff_cost
  FROM (SELECT year, month, account_number, sum(hour_cost) AS cost FROM merchant
        GROUP BY year, month, account_number) m
  LEFT JOIN account_factors f
    ON f.account_number = m.account_number AND f.year = m.year AND f.month = m.month
),
day_ahead AS (
  SELECT s.year, s.month, s.account_number, sum(d.lbmp * s.adjusted_usage) / 1000 AS energy_cost
  FROM standard_v s JOIN day_ahead_lbmp d
    ON d.zone_id = s.zone_id AND d.price_date = s.read_date AND d.hour = s.hour
  WHERE s.utility_id IN (2, 3, 4) AND s.voltage_loss IS NOT NULL
  GROUP BY s.year, s.month, s.account_number
),
volumetric AS (
  SELECT b.year, b.month, b.account_number, sum(b.usage_kwh) * r.adder AS volumetric
  FROM billable b JOIN rates r ON r.utility_id = b.utility_id AND r.year = b.year AND r.month = b.month
  WHERE b.utility_id IN (2, 3, 4)
  GROUP BY b.year, b.month, b.account_number, r.adder
),
capacity_charge AS (
  SELECT k.year, k.month, k.account_number,
         sum(r.capacity_rate * k.capacity_kw * coalesce(f.capacity_percent, 1.0)) AS capacity_charge
  FROM peak k
  LEFT JOIN account_factors f
    ON f.account_number = k.account_number AND f.year = k.year AND f.month = k.month
  LEFT JOIN rates r ON r.utility_id = k.utility_id AND r.year = k.year AND r.month = k.month
  WHERE EXISTS (SELECT 1 FROM account_months m WHERE m.account_number = k.account_number
                AND m.year = k.year AND m.month = k.month)
  GROUP BY k.year, k.month, k.account_number
),
components AS (
  SELECT year, month, account_number, tariff_cost AS energy, NULL::DOUBLE AS volumetric, NULL::DOUBLE AS capacity FROM tariff_cost
  UNION ALL SELECT year, month, account_number, energy_cost, NULL, NULL FROM day_ahead
  UNION ALL SELECT year, month, account_number, NULL, volumetric, NULL FROM volumetric
  UNION ALL SELECT year, month, account_number, NULL, NULL, capacity_charge FROM capacity_charge
),
rollup AS (
  SELECT c.year, c.month, c.account_number, a.utility_id, max(c.energy) AS energy,
         max(c.volumetric) AS volumetric, max(c.capacity) AS capacity
  FROM components c JOIN accounts a ON a.account_number = c.account_number
  WHERE a.utility_id IN (1, 2, 3, 4)
  GROUP BY c.year, c.month, c.account_number, a.utility_id
),
rollup_total AS (
  SELECT *, CASE WHEN energy IS NULL AND volumetric IS NULL AND capacity IS NULL THEN NULL
                 ELSE coalesce(energy, 0) + coalesce(volumetric, 0) + coalesce(capacity, 0) END AS total
  FROM rollup
),
surcharged AS (
  SELECT t.year, t.month, t.account_number, coalesce(f.surcharge, 0.0) AS surcharge,
         t.total * (1 + coalesce(f.surcharge, 0.0)) AS cost
  FROM rollup_total t LEFT JOIN account_factors f
    ON f.account_number = t.account_number AND f.year = t.year AND f.month = t.month
),
population_i AS (
  SELECT 'I' AS bill_type, e.year, e.month, e.account_number, a.zone_id, c.capacity_group,
         c.capacity, c.capacity_percent, e.usage, e.status, b.zone_bill
  FROM estimate e
  JOIN prorated c ON c.year = e.year AND c.month = e.month AND c.account_number = e.account_number
  JOIN accounts a ON a.account_number = e.account_number
  JOIN energy_bills b ON b.bill_type = 'I' AND b.year = e.year AND b.month = e.month AND b.zone_id = a.zone_id
  WHERE EXISTS (SELECT 1 FROM valid_lines l WHERE l.bill_type = 'I' AND l.year = e.year AND l.month = e.month)
),
population_4 AS (
  SELECT '4Month' AS bill_type, s.year, s.month, s.account_number, s.zone_id, c.capacity_group,
         c.capacity, s.description, s.mwh, s.usage_share, s.energy_cost, b.zone_bill
  FROM usage_summary s
  JOIN prorated c ON c.year = s.year AND c.month = s.month AND c.account_number = s.account_number
  JOIN energy_bills b ON b.bill_type = '4Month' AND b.year = s.year AND b.month = s.month AND b.zone_id = s.zone_id
  WHERE EXISTS (SELECT 1 FROM valid_lines l WHERE l.bill_type = '4Month' AND l.year = s.year AND l.month = s.month)
    AND EXISTS (SELECT 1 FROM account_months m WHERE m.account_number = s.account_number
                AND m.year = s.year AND m.month = s.month)
),
zone_alloc AS (
  SELECT *, sum(usage) OVER (PARTITION BY year, month, zone_id) AS zone_usage,
         {_round('usage / NULLIF(sum(usage) OVER (PARTITION BY year, month, zone_id), 0)', 8)} AS zone_share
  FROM population_i
),
capacity_rows AS (
  SELECT p.bill_type, p.year, p.month, p.account_number, p.capacity_group, p.capacity
  FROM population_i p WHERE p.zone_id IN (SELECT zone_id FROM zones)
  UNION ALL
  SELECT bill_type, year, month, account_number, capacity_group, capacity FROM population_4
),
capacity_alloc AS (
  SELECT c.*, c.capacity / NULLIF(sum(c.capacity) OVER (PARTITION BY c.bill_type, c.year, c.month, c.capacity_group), 0) AS capacity_share,
         CASE c.capacity_group WHEN 1 THEN CAST(o.capacity_1 AS DOUBLE) WHEN 2 THEN CAST(o.capacity_2 AS DOUBLE) END
           * (c.capacity / NULLIF(sum(c.capacity) OVER (PARTITION BY c.bill_type, c.year, c.month, c.capacity_group), 0)) AS capacity_alloc
  FROM capacity_rows c LEFT JOIN pools o ON o.bill_type = c.bill_type AND o.year = c.year AND o.month = c.month
),
true_up AS (
  SELECT *, sum(mwh) OVER w AS zone_mwh, sum(energy_cost) OVER w AS zone_cost,
         (zone_bill - sum(energy_cost) OVER w) * (mwh / NULLIF(sum(mwh) OVER w, 0)) AS true_up
  FROM population_4 WINDOW w AS (PARTITION BY year, month, zone_id)
),
initial_rows AS (
  SELECT z.*, sum(z.usage) OVER (PARTITION BY z.year, z.month) AS total_usage,
         z.usage / NULLIF(sum(z.usage) OVER (PARTITION BY z.year, z.month), 0) AS total_share,
         CAST(o.ancillary AS DOUBLE) AS ancillary_pool, CAST(o.adjustment AS DOUBLE) AS adjustment_pool,
         CAST(o.capacity_1 AS DOUBLE) AS capacity_1_pool, CAST(o.capacity_2 AS DOUBLE) AS capacity_2_pool
  FROM zone_alloc z LEFT JOIN pools o ON o.bill_type = 'I' AND o.year = z.year AND o.month = z.month
),
initial_labelled AS (
  SELECT r.*, n.iso_zone,
         r.capacity / NULLIF(sum(r.capacity) OVER (PARTITION BY r.year, r.month, r.capacity_group), 0) AS capacity_share
  FROM initial_rows r JOIN zones n ON n.zone_id = r.zone_id
),
initial_stmt AS (
        SELECT r.year, r.month, r.account_number, a.description, a.agency_code, a.utility_id, r.zone_id,
               r.iso_zone, r.status, r.usage, r.capacity, coalesce(r.capacity_percent, 1.0) AS capacity_percent,
               r.capacity_group, r.zone_bill, r.zone_usage, r.zone_share, r.total_usage, r.total_share,
               r.zone_bill * r.zone_share AS zone_energy, r.ancillary_pool * r.total_share AS ancillary,
               coalesce(r.adjustment_pool, 0) * r.total_share AS adjustment,
               CASE r.capacity_group WHEN 1 THEN r.capacity_1_pool WHEN 2 THEN r.capacity_2_pool END
                 * r.capacity_share AS capacity_alloc,
               r.capacity_share,
               r.zone_bill * r.zone_share + r.ancillary_pool * r.total_share
                 + r.adjustment_pool * r.total_share
                 + CASE r.capacity_group WHEN 1 THEN r.capacity_1_pool WHEN 2 THEN r.capacity_2_pool END
                   * r.capacity_share AS initial_settlement
        FROM initial_labelled r JOIN accounts a ON a.account_number = r.account_number
),
four_stmt AS (
        SELECT t.year, t.month, t.zone_id, t.description, t.account_number, t.mwh, t.usage_share,
               t.energy_cost, t.capacity,
               CAST(o.ancillary AS DOUBLE) * t.usage_share AS ancillary,
               CAST(o.adjustment AS DOUBLE) * t.usage_share AS adjustment,
               CAST(o.initial_adjustment AS DOUBLE) * t.usage_share AS initial_adjustment,
               CASE t.capacity_group WHEN 1 THEN CAST(o.capacity_1 AS DOUBLE)
                    WHEN 2 THEN CAST(o.capacity_2 AS DOUBLE) END
                 * (t.capacity / NULLIF(sum(t.capacity) OVER (PARTITION BY t.year, t.month, t.capacity_group), 0)) AS capacity_alloc,
               t.zone_mwh, t.zone_cost, m.initial_energy_cost, t.zone_bill, t.capacity_group,
               t.capacity / NULLIF(sum(t.capacity) OVER (PARTITION BY t.year, t.month, t.capacity_group), 0) AS capacity_share,
               t.true_up
        FROM true_up t
        LEFT JOIN pools o ON o.bill_type = '4Month' AND o.year = t.year AND o.month = t.month
        LEFT JOIN account_months m
          ON m.account_number = t.account_number AND m.year = t.year AND m.month = t.month
),
adjusted_stmt AS (
        SELECT s.year, s.month, n.iso_zone, a.zone_id, s.account_number, a.description, s.cost
        FROM surcharged s JOIN accounts a ON a.account_number = s.account_number
        JOIN zones n ON n.zone_id = a.zone_id
),
current_rows AS (
  SELECT account_number, meter_number, read_date, hour, usage_kwh, kvarh, quality, loaded_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY account_number, meter_number, read_date, hour
      ORDER BY loaded_at DESC, usage_kwh DESC NULLS LAST, kvarh DESC NULLS LAST, quality DESC NULLS LAST
    ) AS rn
    FROM meter_readings
  ) WHERE rn = 1
),
valid_current AS (
  SELECT * FROM current_rows WHERE hour BETWEEN 1 AND 24 AND usage_kwh IS NOT NULL
),
account_hours AS (
  SELECT account_number, year(read_date) AS year, month(read_date) AS month, read_date, hour,
         sum(usage_kwh) AS load
  FROM valid_current GROUP BY account_number, read_date, hour
),
monthly_usage AS (
  SELECT h.account_number, CAST(h.year AS INTEGER) AS year, CAST(h.month AS INTEGER) AS month,
         sum(h.load) AS kwh, count(*) AS hours, any_value(m.meters) AS meters, max(h.load) AS peak_kwh,
         CASE WHEN max(h.load) > 0
              THEN sum(h.load) / (max(h.load) * 24 * day(last_day(make_date(h.year, h.month, 1)))) END AS load_factor
  FROM account_hours h
  JOIN (SELECT account_number, year(read_date) AS year, month(read_date) AS month,
               count(DISTINCT meter_number) AS meters
        FROM valid_current GROUP BY account_number, year(read_date), month(read_date)) m
    ON m.account_number = h.account_number AND m.year = h.year AND m.month = h.month
  GROUP BY h.account_number, h.year, h.month
),
zone_load AS (
  SELECT a.zone_id, c.read_date, c.hour, sum(c.usage_kwh) AS kwh,
         count(DISTINCT c.account_number) AS accounts, count(DISTINCT c.meter_number) AS meters
  FROM valid_current c JOIN accounts a ON a.account_number = c.account_number
  GROUP BY a.zone_id, c.read_date, c.hour
),
hour_price AS (
  SELECT zone_id, price_date, hour, avg(lbmp) AS price
  FROM day_ahead_lbmp WHERE lbmp IS NOT NULL GROUP BY zone_id, price_date, hour
),
tags AS (
  SELECT account_number, date_start, date_end, peak_date, peak_hour, capacity_kw, import_id
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY account_number, date_start
      ORDER BY import_id DESC, capacity_kw DESC NULLS LAST, date_end DESC, peak_date DESC, peak_hour DESC
    ) AS rn
    FROM iso_peaks
    WHERE month(date_start) = 5 AND day(date_start) = 1
      AND date_end = make_date(year(date_start) + 1, 4, 30)
  ) WHERE rn = 1
),
run_summary AS (
  SELECT 'peak_capacity' AS statement, year, month, count(*) AS rows, sum(cost) AS amount
  FROM peak GROUP BY year, month
  UNION ALL
  SELECT 'initial_settlement', year, month, count(*), sum(initial_settlement) FROM initial_stmt GROUP BY year, month
  UNION ALL
  SELECT 'four_month_settlement', year, month, count(*),
         sum(coalesce(energy_cost, 0) + coalesce(true_up, 0)) FROM four_stmt GROUP BY year, month
  UNION ALL
  SELECT 'adjusted_cost', year, month, count(*), sum(cost) FROM adjusted_stmt GROUP BY year, month
)
"""

_FINAL = {
    "current_accounts": "SELECT year, month, account_number FROM active",
    "account_cohorts": "SELECT year, month, account_number, status FROM cohorts",
    "capacity_group": f"""
        SELECT p.year, p.month, a.account_number, {_group('a.utility_id', 'p.month_start')} AS capacity_group
        FROM accounts a CROSS JOIN periods p""",
    "utility_rate_adders": "SELECT utility_id, year, month, capacity_rate, adder FROM rates",
    "bill_pools": """
        SELECT bill_type, year, month, ancillary, adjustment, capacity_1, capacity_2, initial_adjustment
        FROM pools""",
    "peak_capacity": """
        SELECT year, month, account_number, peak_date, peak_hour, capacity_kw, date_start, date_end,
               import_id, capacity_group, cost, zone_id FROM peak""",
    "prorated_capacity": """
        SELECT year, month, account_number, capacity_group, capacity_percent, capacity FROM prorated""",
    "capacity_charge": "SELECT year, month, account_number, capacity_charge FROM capacity_charge",
    "prior_year_usage": "SELECT year, month, account_number, usage FROM prior_usage",
    "estimated_usage": "SELECT year, month, account_number, status, usage FROM estimate",
    "billable_readings": "SELECT * FROM billable",
    "special_loss_usage": "SELECT * FROM special",
    "standard_loss_usage": "SELECT * FROM standard",
    "zone_hour_usage": "SELECT * FROM zone_hour",
    "flat_ufe_usage": "SELECT * FROM flat",
    "prorata_ufe_usage": "SELECT * FROM prorata",
    "settlement_usage": "SELECT * FROM settle_usage",
    "subzone_energy_cost": "SELECT * FROM subzone_cost",
    "account_usage_summary": "SELECT * FROM usage_summary",
    "tariff_energy_cost": "SELECT * FROM tariff_hours",
    "merchant_charge": "SELECT * FROM merchant",
    "tariff_account_cost": "SELECT * FROM tariff_cost",
    "day_ahead_energy_cost": "SELECT * FROM day_ahead",
    "volumetric_charge": "SELECT * FROM volumetric",
    "account_cost_rollup": """
        SELECT year, month, account_number, utility_id, energy, volumetric, capacity, total
        FROM rollup_total""",
    "tariff_surcharge": "SELECT * FROM surcharged",
    "adjusted_cost": "SELECT * FROM adjusted_stmt",
    "settlement_population": """
        SELECT bill_type, year, month, account_number, zone_id, capacity_group, capacity, zone_bill
        FROM population_i
        UNION ALL
        SELECT bill_type, year, month, account_number, zone_id, capacity_group, capacity, zone_bill
        FROM population_4""",
    "zone_energy_allocation": """
        SELECT year, month, account_number, zone_id, usage, zone_usage, zone_share, zone_bill,
               zone_bill * zone_share AS zone_energy
        FROM zone_alloc""",
    "capacity_pool_allocation": """
        SELECT bill_type, year, month, account_number, capacity_group, capacity, capacity_share,
               capacity_alloc FROM capacity_alloc""",
    "usage_pool_allocation": """
        SELECT p.year, p.month, p.account_number, p.usage_share,
               CAST(o.ancillary AS DOUBLE) * p.usage_share AS ancillary,
               CAST(o.adjustment AS DOUBLE) * p.usage_share AS adjustment,
               CAST(o.initial_adjustment AS DOUBLE) * p.usage_share AS initial_adjustment
        FROM population_4 p LEFT JOIN pools o
          ON o.bill_type = '4Month' AND o.year = p.year AND o.month = p.month""",
    "initial_settlement": "SELECT * FROM initial_stmt",
    "four_month_settlement": "SELECT * FROM four_stmt",
    "zone_true_up": """
        SELECT year, month, account_number, zone_id, mwh, energy_cost, zone_mwh, zone_cost, zone_bill,
               true_up FROM true_up""",
    "merge_meter_readings": "SELECT * FROM current_rows",
    "monthly_account_usage": """
        SELECT account_number, year, month, kwh, hours, meters, peak_kwh, load_factor FROM monthly_usage""",
    "zone_hourly_load": "SELECT * FROM zone_load",
    "reading_completeness": """
        SELECT account_number, meter_number, CAST(year(read_date) AS INTEGER) AS year,
               CAST(month(read_date) AS INTEGER) AS month,
               CAST(count(DISTINCT read_date) AS INTEGER) AS active_days,
               CAST(count(DISTINCT CASE WHEN hour BETWEEN 1 AND 24
                                        THEN CAST(read_date AS VARCHAR) || ':' || CAST(hour AS VARCHAR) END) AS INTEGER) AS present_hours,
               CAST(count(DISTINCT read_date) * 24
                    - count(DISTINCT CASE WHEN hour BETWEEN 1 AND 24
                                          THEN CAST(read_date AS VARCHAR) || ':' || CAST(hour AS VARCHAR) END) AS INTEGER) AS missing_in_days,
               count(*) FILTER (WHERE hour NOT BETWEEN 1 AND 24) AS bad_hours
        FROM meter_readings
        GROUP BY account_number, meter_number, year(read_date), month(read_date)""",
    "duplicate_reading_report": """
        SELECT account_number, CAST(year(read_date) AS INTEGER) AS year, CAST(month(read_date) AS INTEGER) AS month,
               CAST(sum(n_rows) AS BIGINT) AS rows, CAST(sum(n_rows - n_distinct) AS BIGINT) AS exact_repeats,
               count(*) FILTER (WHERE n_distinct >= 2) AS multi_delivered,
               count(*) FILTER (WHERE n_usage >= 2) AS conflicting
        FROM (
          SELECT r.account_number, r.meter_number, r.read_date, r.hour, count(*) AS n_rows,
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM meter_readings d
                   WHERE d.account_number = r.account_number AND d.meter_number = r.meter_number
                     AND d.read_date = r.read_date AND d.hour = r.hour)) AS n_distinct,
                 count(DISTINCT r.usage_kwh) AS n_usage
          FROM meter_readings r
          GROUP BY r.account_number, r.meter_number, r.read_date, r.hour
        )
        GROUP BY account_number, year(read_date), month(read_date)""",
    "late_reading_report": """
        SELECT CAST(year(read_date) AS INTEGER) AS year, CAST(month(read_date) AS INTEGER) AS month,
               CASE WHEN lag <= 7 THEN '0-7' WHEN lag <= 30 THEN '8-30' WHEN lag <= 120 THEN '31-120'
                    ELSE '121+' END AS band,
               count(*) AS rows, sum(usage_kwh) AS kwh, count(DISTINCT account_number) AS accounts
        FROM (SELECT *, datediff('day', read_date, (DATE '1970-01-01' + CAST(floor(epoch(loaded_at) / 86400) AS INTEGER))) AS lag FROM meter_readings)
        GROUP BY ALL""",
    "estimated_reading_share": """
        SELECT account_number, CAST(year(read_date) AS INTEGER) AS year, CAST(month(read_date) AS INTEGER) AS month,
               count(*) AS rows, count(*) FILTER (WHERE upper(trim(quality)) = 'E') AS estimated,
               count(*) FILTER (WHERE quality IS NULL) AS unknown,
               count(*) FILTER (WHERE upper(trim(quality)) = 'E') / count(*) AS share
        FROM current_rows GROUP BY account_number, year(read_date), month(read_date)""",
    "metered_vs_recorded_usage": """
        SELECT m.account_number, m.year, m.month, m.original_kwh, c.metered_kwh,
               c.metered_kwh - m.original_kwh AS difference, c.metered_kwh / NULLIF(m.original_kwh, 0) AS ratio
        FROM account_months m LEFT JOIN (
          SELECT account_number, year(read_date) AS year, month(read_date) AS month, sum(usage_kwh) AS metered_kwh
          FROM current_rows GROUP BY ALL
        ) c ON c.account_number = m.account_number AND c.year = m.year AND c.month = m.month""",
    "usage_anomaly_flags": """
        WITH med AS (SELECT account_number, meter_number, median(usage_kwh) AS med FROM valid_current GROUP BY ALL),
        dev AS (SELECT c.*, m.med, abs(c.usage_kwh - m.med) AS dev FROM valid_current c
                JOIN med m ON m.account_number = c.account_number AND m.meter_number = c.meter_number),
        mad AS (SELECT account_number, meter_number, median(dev) AS mad FROM dev GROUP BY ALL)
        SELECT d.account_number, d.meter_number, d.read_date, d.hour, d.usage_kwh, d.med, m.mad,
               CASE WHEN d.usage_kwh < 0 THEN 'negative' ELSE 'outlier' END AS reason
        FROM dev d JOIN mad m ON m.account_number = d.account_number AND m.meter_number = d.meter_number
        WHERE d.usage_kwh < 0 OR (m.mad > 0 AND d.dev > 10 * m.mad)""",
    "missing_hour_imputation": """
        WITH p AS (SELECT account_number, meter_number, read_date, hour, usage_kwh FROM valid_current
                   WHERE usage_kwh >= 0),
        days AS (SELECT account_number, meter_number, read_date FROM p GROUP BY ALL
                 HAVING count(*) BETWEEN 20 AND 23),
        gaps AS (SELECT d.*, CAST(h.hour AS INTEGER) AS hour FROM days d CROSS JOIN generate_series(1, 24) h(hour)
                 WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.account_number = d.account_number
                   AND p.meter_number = d.meter_number AND p.read_date = d.read_date AND p.hour = h.hour)),
        near AS (
          SELECT g.account_number, g.meter_number, g.read_date, g.hour,
                 max(p.hour) FILTER (WHERE p.hour < g.hour) AS h0, arg_max(p.usage_kwh, p.hour) FILTER (WHERE p.hour < g.hour) AS v0,
                 min(p.hour) FILTER (WHERE p.hour > g.hour) AS h1, arg_min(p.usage_kwh, p.hour) FILTER (WHERE p.hour > g.hour) AS v1
          FROM gaps g JOIN p ON p.account_number = g.account_number AND p.meter_number = g.meter_number
           AND p.read_date = g.read_date
          GROUP BY g.account_number, g.meter_number, g.read_date, g.hour)
        SELECT account_number, meter_number, read_date, hour,
               CASE WHEN h0 IS NULL THEN v1 WHEN h1 IS NULL THEN v0
                    ELSE v0 + (v1 - v0) * (hour - h0) / CAST(h1 - h0 AS DOUBLE) END AS usage_kwh
        FROM near""",
    "year_over_year_usage": """
        SELECT n.account_number, n.year, n.month, n.kwh, p.kwh AS prior_kwh, n.kwh - p.kwh AS change,
               n.kwh / NULLIF(p.kwh, 0) AS ratio
        FROM monthly_usage n JOIN monthly_usage p
          ON p.account_number = n.account_number AND p.year = n.year - 1 AND p.month = n.month""",
    "rolling_usage_12m": """
        SELECT n.account_number, n.year, n.month, sum(p.kwh) AS kwh_12m, CAST(count(*) AS INTEGER) AS months_present
        FROM monthly_usage n JOIN monthly_usage p
          ON p.account_number = n.account_number
         AND p.year * 12 + p.month BETWEEN n.year * 12 + n.month - 11 AND n.year * 12 + n.month
        GROUP BY n.account_number, n.year, n.month""",
    "load_weighted_price": """
        SELECT l.zone_id, CAST(year(l.read_date) AS INTEGER) AS year, CAST(month(l.read_date) AS INTEGER) AS month,
               sum(l.kwh) AS kwh, sum(l.kwh * p.price) / NULLIF(sum(l.kwh), 0) AS weighted_price,
               any_value(a.average_price) AS average_price
        FROM zone_load l JOIN hour_price p ON p.zone_id = l.zone_id AND p.price_date = l.read_date AND p.hour = l.hour
        LEFT JOIN (SELECT zone_id, year(price_date) AS year, month(price_date) AS month, avg(price) AS average_price
                   FROM hour_price GROUP BY ALL) a
          ON a.zone_id = l.zone_id AND a.year = year(l.read_date) AND a.month = month(l.read_date)
        GROUP BY l.zone_id, year(l.read_date), month(l.read_date)""",
    "price_gap_report": """
        WITH bounds AS (SELECT min(month_start) AS lo, CAST(max(next_start) - INTERVAL 1 DAY AS DATE) AS hi FROM periods),
        series AS (
          SELECT 'day_ahead' AS source, zone_id AS series_id, price_date, hour, lbmp FROM day_ahead_lbmp
          UNION ALL SELECT 'subzone', subzone_id, price_date, hour, lbmp FROM subzone_hours),
        inspan AS (SELECT s.* FROM series s, bounds b WHERE s.price_date BETWEEN b.lo AND b.hi),
        ids AS (SELECT DISTINCT source, series_id FROM inspan),
        days AS (SELECT i.source, i.series_id, CAST(d.d AS DATE) AS price_date
                 FROM ids i, bounds b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) d(d)),
        per_hour AS (SELECT source, series_id, price_date, hour, count(*) AS n,
                            count(*) FILTER (WHERE lbmp IS NULL) AS nulls FROM inspan GROUP BY ALL),
        missing AS (
          SELECT d.source, d.series_id, d.price_date, list(CAST(h.h AS INTEGER) ORDER BY h.h) AS missing_hours
          FROM days d CROSS JOIN generate_series(1, 24) h(h)
          WHERE NOT EXISTS (SELECT 1 FROM per_hour x WHERE x.source = d.source AND x.series_id = d.series_id
                            AND x.price_date = d.price_date AND x.hour = h.h)
          GROUP BY ALL),
        per_day AS (
          SELECT source, series_id, price_date, CAST(sum(nulls) AS INTEGER) AS null_prices,
                 list(hour ORDER BY hour) FILTER (WHERE n > 1) AS repeated_hours
          FROM per_hour GROUP BY ALL)
        SELECT d.source, d.series_id, d.price_date,
               coalesce(m.missing_hours, CAST([] AS INTEGER[])) AS missing_hours,
               coalesce(p.null_prices, 0) AS null_prices,
               coalesce(p.repeated_hours, CAST([] AS INTEGER[])) AS repeated_hours
        FROM days d
        LEFT JOIN missing m ON m.source = d.source AND m.series_id = d.series_id AND m.price_date = d.price_date
        LEFT JOIN per_day p ON p.source = d.source AND p.series_id = d.series_id AND p.price_date = d.price_date
        WHERE m.missing_hours IS NOT NULL OR coalesce(p.null_prices, 0) > 0 OR len(p.repeated_hours) > 0""",
    "coincident_peak_tags": """
        WITH sys AS (SELECT read_date, hour, sum(kwh) AS kwh FROM zone_load GROUP BY ALL),
        ranked AS (SELECT year(read_date) AS summer, read_date, hour,
                          row_number() OVER (PARTITION BY year(read_date) ORDER BY kwh DESC, read_date, hour) AS rn
                   FROM sys WHERE month(read_date) IN (6, 7, 8)),
        peaks AS (SELECT make_date(summer + 1, 5, 1) AS date_start, read_date AS peak_date, hour AS peak_hour
                  FROM ranked WHERE rn = 1),
        derived AS (SELECT c.account_number, p.date_start, p.peak_date, p.peak_hour, sum(c.usage_kwh) AS derived_kw
                    FROM valid_current c JOIN accounts a ON a.account_number = c.account_number
                    JOIN peaks p ON c.read_date = p.peak_date AND c.hour = p.peak_hour GROUP BY ALL)
        SELECT d.account_number, d.date_start, d.peak_date, d.peak_hour, d.derived_kw, t.capacity_kw AS tagged_kw,
               d.derived_kw - t.capacity_kw AS difference
        FROM derived d LEFT JOIN tags t ON t.account_number = d.account_number AND t.date_start = d.date_start""",
    "ingest_peaks": "SELECT * FROM tags",
    "capacity_tag_coverage": """
        SELECT v.year, v.month, a.utility_id, count(*) AS active_accounts,
               count(*) FILTER (WHERE EXISTS (SELECT 1 FROM peak k WHERE k.year = v.year AND k.month = v.month
                                              AND k.account_number = v.account_number)) AS tagged_accounts,
               count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM peak k WHERE k.year = v.year AND k.month = v.month
                                                  AND k.account_number = v.account_number)) AS untagged_accounts
        FROM active v JOIN accounts a ON a.account_number = v.account_number
        WHERE a.utility_id IN (1, 2, 3, 4)
        GROUP BY v.year, v.month, a.utility_id""",
    "peak_tag_changes": """
        SELECT n.account_number, n.date_start, p.capacity_kw AS prior_kw, n.capacity_kw,
               n.capacity_kw / NULLIF(p.capacity_kw, 0) AS ratio,
               (n.capacity_kw / NULLIF(p.capacity_kw, 0)) IS NULL
                 OR abs(n.capacity_kw / NULLIF(p.capacity_kw, 0) - 1) > 0.2 AS flagged
        FROM tags n JOIN tags p
          ON p.account_number = n.account_number AND p.date_start = CAST(n.date_start - INTERVAL 1 YEAR AS DATE)
        WHERE n.capacity_kw IS NOT NULL AND p.capacity_kw IS NOT NULL""",
    "top_accounts_by_cost": """
        SELECT year, month, zone_id, CAST(rank AS INTEGER) AS rank, account_number, cost FROM (
          SELECT *, row_number() OVER (PARTITION BY year, month, zone_id ORDER BY cost DESC, account_number) AS rank
          FROM adjusted_stmt WHERE cost IS NOT NULL) WHERE rank <= 10""",
    "agency_monthly_cost": """
        SELECT CASE WHEN upper(trim(a.agency_code)) IS NULL OR upper(trim(a.agency_code)) = '' THEN 'UNKNOWN'
                    ELSE upper(trim(a.agency_code)) END AS agency,
               c.year, c.month, sum(c.cost) AS cost, count(DISTINCT c.account_number) AS accounts
        FROM adjusted_stmt c JOIN accounts a ON a.account_number = c.account_number
        GROUP BY 1, c.year, c.month""",
    "unsettled_accounts": """
        WITH b AS (SELECT DISTINCT year, month, account_number, utility_id, zone_id FROM billable
                   WHERE (year, month) IN (SELECT year, month FROM valid_lines WHERE bill_type = '4Month'))
        SELECT b.year, b.month, b.account_number,
               CASE WHEN b.utility_id NOT IN (1, 2, 3, 4) THEN 'unsupported_utility'
                    WHEN NOT EXISTS (SELECT 1 FROM usage_summary s WHERE s.year = b.year AND s.month = b.month
                                     AND s.account_number = b.account_number) THEN 'no_priced_usage'
                    WHEN NOT EXISTS (SELECT 1 FROM prorated c WHERE c.year = b.year AND c.month = b.month
                                     AND c.account_number = b.account_number) THEN 'no_capacity_tag'
                    WHEN NOT EXISTS (SELECT 1 FROM energy_bills e WHERE e.bill_type = '4Month' AND e.year = b.year
                                     AND e.month = b.month AND e.zone_id = b.zone_id) THEN 'no_zone_bill'
                    WHEN NOT EXISTS (SELECT 1 FROM account_months m WHERE m.year = b.year AND m.month = b.month
                                     AND m.account_number = b.account_number) THEN 'no_account_month'
               END AS reason
        FROM b
        WHERE NOT EXISTS (SELECT 1 FROM four_stmt f WHERE f.year = b.year AND f.month = b.month
                          AND f.account_number = b.account_number)""",
    "settlement_reconciliation": """
        SELECT bill_type, year, month, zone_id, any_value(zone_bill) AS zone_bill, sum(term) AS allocated,
               any_value(zone_bill) - sum(term) AS gap, count(*) FILTER (WHERE has_null) AS null_terms
        FROM (
          SELECT 'I' AS bill_type, year, month, zone_id, zone_bill, coalesce(zone_bill * zone_share, 0) AS term,
                 zone_bill * zone_share IS NULL AS has_null FROM zone_alloc
          UNION ALL
          SELECT '4Month', year, month, zone_id, zone_bill, coalesce(energy_cost, 0) + coalesce(true_up, 0),
                 energy_cost IS NULL OR true_up IS NULL FROM true_up
        ) GROUP BY bill_type, year, month, zone_id""",
    "settlement_drift": """
        WITH both_bills AS (SELECT year, month FROM valid_lines GROUP BY year, month
                            HAVING count(*) FILTER (WHERE bill_type = 'I') > 0
                               AND count(*) FILTER (WHERE bill_type = '4Month') > 0),
        i AS (SELECT year, month, account_number, sum(initial_settlement) AS initial_total FROM initial_stmt
              WHERE (year, month) IN (SELECT year, month FROM both_bills) GROUP BY ALL),
        f AS (SELECT year, month, account_number,
                     sum(coalesce(energy_cost, 0) + coalesce(ancillary, 0) + coalesce(adjustment, 0)
                         + coalesce(capacity_alloc, 0) + coalesce(true_up, 0)) AS final_total
              FROM four_stmt WHERE (year, month) IN (SELECT year, month FROM both_bills) GROUP BY ALL)
        SELECT coalesce(i.year, f.year) AS year, coalesce(i.month, f.month) AS month,
               coalesce(i.account_number, f.account_number) AS account_number, i.initial_total, f.final_total,
               f.final_total - i.initial_total AS drift
        FROM i FULL OUTER JOIN f ON f.year = i.year AND f.month = i.month AND f.account_number = i.account_number""",
    "tariff_vs_market_cost": """
        SELECT t.year, t.month, t.account_number, t.tariff_cost, m.market_cost, t.tariff_cost - m.market_cost AS difference
        FROM tariff_cost t LEFT JOIN (
          SELECT b.year, b.month, b.account_number, sum(b.usage_kwh * p.price / 1000) AS market_cost
          FROM billable b JOIN hour_price p ON p.zone_id = b.zone_id AND p.price_date = b.read_date AND p.hour = b.hour
          WHERE b.utility_id = 1 AND b.usage_kwh IS NOT NULL GROUP BY ALL
        ) m ON m.year = t.year AND m.month = t.month AND m.account_number = t.account_number""",
    "ufe_zone_summary": """
        SELECT s.utility_id, s.zone_id, s.year, s.month, sum(s.adjusted_usage) AS adjusted_kwh,
               sum(u.ufe_usage - u.adjusted_usage) AS ufe_kwh_added,
               count(*) FILTER (WHERE u.account_number IS NULL) AS dropped_rows,
               count(*) FILTER (WHERE u.account_number IS NOT NULL AND u.ufe_usage IS NULL) AS null_rows
        FROM standard s LEFT JOIN settle_usage u
          ON u.year = s.year AND u.month = s.month AND u.account_number = s.account_number
         AND u.meter_number = s.meter_number AND u.read_date = s.read_date AND u.hour = s.hour
         AND u.usage_kwh IS NOT DISTINCT FROM s.usage_kwh
        WHERE s.utility_id IN (1, 2, 3, 4)
        GROUP BY s.utility_id, s.zone_id, s.year, s.month""",
    "ingest_meter_readings": """
        SELECT DISTINCT r.*, CAST(year(r.read_date) AS INTEGER) AS year, CAST(month(r.read_date) AS INTEGER) AS month
        FROM meter_readings r
        WHERE r.account_number IN (SELECT account_number FROM accounts)
          AND r.hour BETWEEN 1 AND 24 AND r.usage_kwh >= 0""",
    "ingest_accounts": """
        SELECT account_number, len(reasons) = 0 AS valid, reasons FROM (
          SELECT a.account_number, list_filter([
            CASE WHEN a.utility_id IS NULL OR a.utility_id NOT IN (1, 2, 3, 4) THEN 'unknown_utility' END,
            CASE WHEN a.zone_id NOT IN (SELECT zone_id FROM zones) OR a.zone_id IS NULL THEN 'unlabelled_zone' END,
            CASE WHEN a.cancel_date < a.go_live_date THEN 'cancel_before_go_live' END,
            CASE WHEN a.voltage_level IS NULL THEN 'missing_voltage' END,
            CASE WHEN a.service_class IS NULL OR trim(a.service_class) = '' THEN 'missing_service_class' END
          ], lambda x: x IS NOT NULL) AS reasons
          FROM accounts a)""",
    "ingest_bill_lines": """
        SELECT bill_type, year, month, zone_id, amount AS energy_cost FROM valid_lines WHERE charge_code = 'ENERGY'""",
    "monthly_settlement_run": """
        SELECT statement, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, rows,
               CAST(amount AS DOUBLE) AS amount FROM run_summary""",
    "account_move_history": later_sql.ACCOUNT_MOVE_HISTORY,
    "account_move_corrections": later_sql.ACCOUNT_MOVE_CORRECTIONS,
    "record_comparison_values": later_sql.RECORD_COMPARISON_VALUES,
    "settle_requested_month": later_sql.SETTLE_REQUESTED_MONTH,
    "cost_change_drivers": later_sql.COST_CHANGE_DRIVERS,
    "voltage_loss_cost": later_sql.VOLTAGE_LOSS_COST,
    "tariff_class_savings": later_sql.TARIFF_CLASS_SAVINGS,
    "subzone_price_spread": later_sql.SUBZONE_PRICE_SPREAD,
    "unmatched_reading_recovery": later_sql.UNMATCHED_READING_RECOVERY,
    "settlement_energy_audit": later_sql.SETTLEMENT_ENERGY_AUDIT,
    "purchase_savings_report": later_sql.PURCHASE_SAVINGS_REPORT,
    "agency_invoices": later_sql.AGENCY_INVOICES,
}


def query_sql(name: str) -> str:
    """Complete SQL of the query ``name``."""
    final = _FINAL[name].strip()
    if final.startswith("WITH "):
        return f"WITH {_STEPS.strip()},\n{final[5:]}"
    return f"WITH {_STEPS.strip()}\n{final}"


QUERY_SQL: dict[str, str] = {name: query_sql(name) for name in _FINAL}
QUERY_SQL["resettlement_adjustments"] = later_sql.resettlement_adjustments(_STEPS.strip())
