"""Plain SQL of the jobs that settle again, look back or compare, for checking the Spark operators.

The statements continue the steps of :mod:`gridledger.operators.query_sql`.
"""

_FOUR_MONTH_AMOUNT = (
    "coalesce(energy_cost, 0) + coalesce(ancillary, 0) + coalesce(adjustment, 0) + coalesce(capacity_alloc, 0) + coalesce(true_up, 0)"
)

_VERSIONS = """versions AS (
          SELECT * FROM (
            SELECT account_number, effective_date, utility_id, zone_id, voltage_level, row_number() OVER (
              PARTITION BY account_number, effective_date
              ORDER BY recorded_at DESC, utility_id DESC NULLS LAST, zone_id DESC NULLS LAST, voltage_level DESC NULLS LAST
            ) AS rn FROM account_history
          ) WHERE rn = 1
        )"""

_BILLS = f"""bills AS (
          SELECT account_number, year, month, sum(i) AS initial_amount, sum(f) AS four_month_amount, sum(c) AS adjusted_cost
          FROM (
            SELECT account_number, year, month, initial_settlement AS i, NULL::DOUBLE AS f, NULL::DOUBLE AS c FROM initial_stmt
            UNION ALL SELECT account_number, year, month, NULL, {_FOUR_MONTH_AMOUNT}, NULL FROM four_stmt
            UNION ALL SELECT account_number, year, month, NULL, NULL, cost FROM adjusted_stmt
          ) GROUP BY account_number, year, month
        ),
        agencies AS (
          SELECT account_number, CASE WHEN trim(coalesce(agency_code, '')) = '' THEN 'UNKNOWN' ELSE upper(trim(agency_code)) END AS agency
          FROM accounts
        )"""


def _cents(x: str) -> str:
    return f"(sign({x}) * floor(abs({x}) * 100 + 0.5) / 100)"


ACCOUNT_MOVE_HISTORY = f"""WITH {_VERSIONS},
        attributes AS (
          SELECT account_number, effective_date, 'utility' AS attribute, utility_id AS value FROM versions
          UNION ALL SELECT account_number, effective_date, 'zone', zone_id FROM versions
          UNION ALL SELECT account_number, effective_date, 'voltage', voltage_level FROM versions
        ),
        marked AS (
          SELECT *, row_number() OVER w AS n, lag(value) OVER w AS before
          FROM attributes WINDOW w AS (PARTITION BY account_number, attribute ORDER BY effective_date)
        ),
        starts AS (
          SELECT *, lead(effective_date) OVER (PARTITION BY account_number, attribute ORDER BY effective_date) AS until
          FROM marked WHERE n = 1 OR value IS DISTINCT FROM before
        )
        SELECT account_number, attribute, effective_date AS valid_from, value,
               CAST(date_trunc('month', effective_date) AS DATE) AS first_month,
               CAST(date_trunc('month', until - 1) AS DATE) AS last_month
        FROM starts WHERE account_number IN (SELECT account_number FROM starts WHERE n > 1)"""

ACCOUNT_MOVE_CORRECTIONS = f"""WITH {_VERSIONS},
        days AS (
          SELECT a.account_number, p.year, p.month, d.day, a.utility_id AS now_u, a.zone_id AS now_z, a.voltage_level AS now_v
          FROM accounts a CROSS JOIN periods p, LATERAL (SELECT CAST(unnest(generate_series(p.month_start, p.next_start - 1, INTERVAL 1 DAY)) AS DATE) AS day) d
          WHERE a.account_number IN (SELECT account_number FROM versions)
        ),
        in_force AS (
          SELECT d.*, CASE WHEN v.account_number IS NULL THEN now_u ELSE v.utility_id END AS u,
                 CASE WHEN v.account_number IS NULL THEN now_z ELSE v.zone_id END AS z,
                 CASE WHEN v.account_number IS NULL THEN now_v ELSE v.voltage_level END AS v
          FROM days d ASOF LEFT JOIN versions v ON v.account_number = d.account_number AND d.day >= v.effective_date
        ),
        moved AS (
          SELECT DISTINCT account_number, year, month FROM in_force
          WHERE u IS DISTINCT FROM now_u OR z IS DISTINCT FROM now_z OR v IS DISTINCT FROM now_v
        ),
        dated AS (
          SELECT b.year, b.month, b.account_number, b.meter_number, b.read_date, b.hour, b.usage_kwh, b.service_class, f.u, f.z, f.v
          FROM billable b JOIN in_force f ON f.account_number = b.account_number AND f.day = b.read_date
          WHERE (b.account_number, b.year, b.month) IN (SELECT account_number, year, month FROM moved)
        ),
        parts AS (
          SELECT d.year, d.month, d.account_number,
                 sum(d.usage_kwh * t.rate_per_mwh / 1000 * (1 + t.mfc_f) + d.usage_kwh * t.mfc_c) * coalesce(any_value(f.special_loss), 1) AS part
          FROM dated d JOIN tariff_prices t ON t.utility_id = d.u AND t.zone_id = d.z AND t.voltage_level = d.v
            AND t.service_class = d.service_class AND t.price_date = d.read_date AND t.hour = d.hour
          LEFT JOIN account_factors f ON f.account_number = d.account_number AND f.year = d.year AND f.month = d.month
          WHERE d.u = 1 GROUP BY ALL
          UNION ALL
          SELECT d.year, d.month, d.account_number,
                 sum(p.lbmp * d.usage_kwh * l.standard_factor * coalesce(f.special_loss, 1)) / 1000
          FROM (SELECT DISTINCT * FROM dated) d
          JOIN loss_factors l ON l.utility_id = d.u AND l.voltage_level = d.v AND l.year = d.year AND l.month = d.month
          JOIN day_ahead_lbmp p ON p.zone_id = d.z AND p.price_date = d.read_date AND p.hour = d.hour
          LEFT JOIN account_factors f ON f.account_number = d.account_number AND f.year = d.year AND f.month = d.month
          WHERE d.u IN (2, 3, 4) AND l.voltage_loss IS NOT NULL GROUP BY d.year, d.month, d.account_number
          UNION ALL
          SELECT d.year, d.month, d.account_number, sum(d.usage_kwh) * r.adder
          FROM dated d JOIN rates r ON r.utility_id = d.u AND r.year = d.year AND r.month = d.month
          WHERE d.u IN (2, 3, 4) GROUP BY d.year, d.month, d.account_number, d.u, r.adder
          UNION ALL
          SELECT p.year, p.month, k.account_number, sum(r.capacity_rate * k.capacity_kw * coalesce(f.capacity_percent, 1))
          FROM iso_peaks k JOIN periods p ON k.date_start = p.cap_start AND k.date_end = p.cap_end
          JOIN active a ON a.account_number = k.account_number AND a.year = p.year AND a.month = p.month
          JOIN in_force i ON i.account_number = k.account_number AND i.day = p.month_start AND i.u IN (1, 2, 3, 4)
          JOIN account_months m ON m.account_number = k.account_number AND m.year = p.year AND m.month = p.month
          JOIN rates r ON r.utility_id = i.u AND r.year = p.year AND r.month = p.month
          LEFT JOIN account_factors f ON f.account_number = k.account_number AND f.year = p.year AND f.month = p.month
          GROUP BY p.year, p.month, k.account_number
        ),
        owed AS (
          SELECT p.year, p.month, p.account_number, sum(p.part) * (1 + coalesce(any_value(f.surcharge), 0)) AS cost
          FROM parts p LEFT JOIN account_factors f
            ON f.account_number = p.account_number AND f.year = p.year AND f.month = p.month
          GROUP BY p.year, p.month, p.account_number
        )
        SELECT year, month, account_number, s.cost AS billed_cost, o.cost AS dated_cost,
               {_cents("(coalesce(o.cost, 0) - coalesce(s.cost, 0))")} AS correction
        FROM surcharged s FULL JOIN owed o USING (year, month, account_number)
        WHERE (account_number, year, month) IN (SELECT account_number, year, month FROM moved)"""

RECORD_COMPARISON_VALUES = """WITH first_delivery AS (
          SELECT * FROM (
            SELECT b.year, b.month, r.account_number, r.usage_kwh, row_number() OVER (
              PARTITION BY r.account_number, r.meter_number, r.read_date, r.hour ORDER BY r.loaded_at, r.usage_kwh DESC NULLS LAST
            ) AS rn
            FROM meter_readings r JOIN (SELECT DISTINCT year, month, account_number, read_date FROM billable) b
              ON b.account_number = r.account_number AND b.read_date = r.read_date
          ) WHERE rn = 1 AND (year, month) IN (SELECT year, month FROM valid_lines WHERE bill_type = 'I')
        ),
        energy AS (SELECT account_number, year, month, sum(zone_energy) AS initial_energy_cost FROM initial_stmt GROUP BY ALL),
        usage AS (SELECT account_number, year, month, sum(usage_kwh) AS original_kwh FROM first_delivery GROUP BY ALL)
        SELECT account_number, year, month, original_kwh, initial_energy_cost
        FROM usage FULL JOIN energy USING (account_number, year, month)"""

SETTLE_REQUESTED_MONTH = f"""WITH amounts AS (
          SELECT 'initial_settlement' AS statement, account_number, initial_settlement AS amount FROM initial_stmt WHERE year = 2014 AND month = 6
          UNION ALL SELECT 'four_month_settlement', account_number, {_FOUR_MONTH_AMOUNT} FROM four_stmt WHERE year = 2014 AND month = 6
          UNION ALL SELECT 'adjusted_cost', account_number, cost FROM adjusted_stmt WHERE year = 2014 AND month = 6
          UNION ALL SELECT 'peak_capacity', k.account_number, r.capacity_rate * k.capacity_kw
          FROM peak k LEFT JOIN rates r ON r.utility_id = k.utility_id AND r.year = k.year AND r.month = k.month
          WHERE k.year = 2014 AND k.month = 6
        )
        SELECT m.statement, row_number() OVER (
                 PARTITION BY m.statement ORDER BY a.zone_id NULLS FIRST, a.description NULLS FIRST, m.account_number, m.amount NULLS FIRST
               ) AS position, a.zone_id, m.account_number, a.description, m.amount
        FROM amounts m JOIN accounts a ON a.account_number = m.account_number"""

COST_CHANGE_DRIVERS = """WITH costs AS (
          SELECT r.year, r.month, r.account_number, coalesce(r.energy, 0) + coalesce(r.volumetric, 0) AS e,
                 coalesce(r.capacity, 0) AS c, coalesce(u.kwh, 0) AS kwh
          FROM rollup r LEFT JOIN (SELECT year, month, account_number, sum(usage_kwh) AS kwh FROM billable GROUP BY ALL) u
            ON u.year = r.year AND u.month = r.month AND u.account_number = r.account_number
        )
        SELECT n.year, n.month, n.account_number, n.kwh, p.kwh AS prior_kwh, n.e + n.c - p.e - p.c AS cost_change,
               (n.kwh - p.kwh) * p.e / NULLIF(p.kwh, 0) AS usage_effect,
               n.e - p.e - (n.kwh - p.kwh) * p.e / NULLIF(p.kwh, 0) AS price_effect, n.c - p.c AS capacity_effect
        FROM costs n JOIN costs p ON p.year = n.year - 1 AND p.month = n.month AND p.account_number = n.account_number"""

VOLTAGE_LOSS_COST = """WITH with_loss AS (
          SELECT s.year, s.month, s.account_number, sum(d.lbmp * s.usage_kwh * (1 + s.voltage_loss / 100)) / 1000 AS loss_cost
          FROM standard_v s JOIN day_ahead_lbmp d ON d.zone_id = s.zone_id AND d.price_date = s.read_date AND d.hour = s.hour
          WHERE s.utility_id IN (2, 3, 4) AND s.voltage_loss IS NOT NULL GROUP BY ALL
        )
        SELECT year, month, account_number, b.energy_cost AS billed_cost, w.loss_cost, w.loss_cost - b.energy_cost AS difference
        FROM day_ahead b JOIN with_loss w USING (year, month, account_number)"""

TARIFF_CLASS_SAVINGS = """WITH class_hours AS (
          SELECT b.account_number, b.year, b.month, b.usage_kwh,
                 b.usage_kwh * x.rate_per_mwh / 1000 * x.mfc_f + b.usage_kwh * x.mfc_c + b.usage_kwh * x.rate_per_mwh / 1000 AS two,
                 b.usage_kwh * y.rate_per_mwh / 1000 * y.mfc_f + b.usage_kwh * y.mfc_c + b.usage_kwh * y.rate_per_mwh / 1000 AS three
          FROM billable b
          JOIN tariff_prices x ON x.utility_id = b.utility_id AND x.zone_id = b.zone_id AND x.voltage_level = b.voltage_level
            AND x.price_date = b.read_date AND x.hour = b.hour AND x.service_class = 'SC2'
          JOIN tariff_prices y ON y.utility_id = b.utility_id AND y.zone_id = b.zone_id AND y.voltage_level = b.voltage_level
            AND y.price_date = b.read_date AND y.hour = b.hour AND y.service_class = 'SC3'
          WHERE b.utility_id = 1
        ),
        class_costs AS (
          SELECT h.account_number, CASE WHEN h.month >= 5 THEN h.year ELSE h.year - 1 END AS capability_year,
                 sum(two * coalesce(f.special_loss, 1)) AS sc2_cost, sum(three * coalesce(f.special_loss, 1)) AS sc3_cost
          FROM class_hours h LEFT JOIN account_factors f
            ON f.account_number = h.account_number AND f.year = h.year AND f.month = h.month
          WHERE two IS NOT NULL AND three IS NOT NULL GROUP BY ALL
        )
        SELECT c.account_number, c.capability_year, upper(trim(a.service_class)) AS current_class, c.sc2_cost, c.sc3_cost,
               CASE WHEN c.sc3_cost < c.sc2_cost THEN 'SC3' ELSE 'SC2' END AS best_class,
               CASE upper(trim(a.service_class)) WHEN 'SC2' THEN c.sc2_cost WHEN 'SC3' THEN c.sc3_cost END - least(c.sc2_cost, c.sc3_cost) AS saving
        FROM class_costs c JOIN accounts a ON a.account_number = c.account_number"""

SUBZONE_PRICE_SPREAD = """WITH both_prices AS (
          SELECT s.subzone_id, s.utility_id, s.zone_id, s.price_date, s.lbmp, h.price
          FROM subzone_hours s LEFT JOIN hour_price h ON h.zone_id = s.zone_id AND h.price_date = s.price_date AND h.hour = s.hour
          WHERE s.description ILIKE 'NYISO%'
        )
        SELECT subzone_id, utility_id, zone_id, CAST(year(price_date) AS INTEGER) AS year, CAST(month(price_date) AS INTEGER) AS month,
               count(lbmp + price) AS hours, avg(lbmp) FILTER (WHERE price IS NOT NULL) AS subzone_price,
               avg(price) FILTER (WHERE lbmp IS NOT NULL) AS day_ahead_price,
               avg(lbmp - price) AS spread
        FROM both_prices GROUP BY subzone_id, utility_id, zone_id, year(price_date), month(price_date)"""

UNMATCHED_READING_RECOVERY = """WITH matched AS (SELECT * FROM meter_readings WHERE account_number IN (SELECT account_number FROM accounts)),
        places AS (
          SELECT meter_number, account_number, rank() OVER (PARTITION BY meter_number ORDER BY count(*) DESC) AS place
          FROM matched GROUP BY meter_number, account_number
        ),
        owners AS (SELECT meter_number, min(account_number) AS owner FROM places WHERE place = 1 GROUP BY meter_number HAVING count(*) = 1),
        given AS (
          SELECT o.owner AS account_number, r.* EXCLUDE (account_number)
          FROM meter_readings r JOIN owners o ON o.meter_number = r.meter_number
          WHERE r.account_number NOT IN (SELECT account_number FROM accounts)
        ),
        states AS (
          SELECT 'before' AS state, * FROM matched UNION ALL SELECT 'after', * FROM matched UNION ALL BY NAME SELECT 'after' AS state, * FROM given
        ),
        resolved AS (
          SELECT * FROM states QUALIFY row_number() OVER (
            PARTITION BY state, account_number, meter_number, read_date, hour
            ORDER BY loaded_at DESC, usage_kwh DESC NULLS LAST, kvarh DESC NULLS LAST, quality DESC NULLS LAST
          ) = 1
        ),
        sums AS (
          SELECT account_number, CAST(year(read_date) AS INTEGER) AS year, CAST(month(read_date) AS INTEGER) AS month,
                 coalesce(sum(usage_kwh) FILTER (WHERE state = 'before'), 0) AS kwh_before,
                 coalesce(sum(usage_kwh) FILTER (WHERE state = 'after'), 0) AS kwh_after
          FROM resolved GROUP BY ALL
        )
        SELECT s.account_number, s.year, s.month, g.reassigned_rows, s.kwh_before, s.kwh_after, round(s.kwh_after - s.kwh_before, 3) AS recovered_kwh
        FROM sums s JOIN (
          SELECT account_number, year(read_date) AS year, month(read_date) AS month, count(*) AS reassigned_rows FROM given GROUP BY ALL
        ) g ON g.account_number = s.account_number AND g.year = s.year AND g.month = s.month"""

SETTLEMENT_ENERGY_AUDIT = """WITH deliveries AS (
          SELECT p.year, p.month, r.*, row_number() OVER (
            PARTITION BY r.account_number, r.meter_number, r.read_date, r.hour, r.usage_kwh
          ) AS copy
          FROM meter_readings r JOIN periods p ON r.read_date >= p.month_start AND r.read_date < p.next_start
          WHERE (p.year, p.month) IN (SELECT (year, month) FROM valid_lines WHERE bill_type = '4Month')
        ),
        fates AS (
          SELECT *, CASE
            WHEN account_number NOT IN (SELECT account_number FROM accounts) THEN 'unknown_account'
            WHEN (account_number, read_date) NOT IN (SELECT (account_number, read_date) FROM billable) THEN 'not_billable'
            WHEN usage_kwh IS NULL THEN 'no_usage'
            WHEN (account_number, read_date) NOT IN (SELECT (account_number, read_date) FROM standard) THEN 'no_loss_factor'
            WHEN copy > 1 THEN 'repeated'
            WHEN (account_number, meter_number, read_date, hour, usage_kwh) NOT IN (
              SELECT (account_number, meter_number, read_date, hour, usage_kwh) FROM settle_usage WHERE ufe_usage IS NOT NULL
            ) THEN 'no_ufe'
            WHEN (account_number, read_date, hour) NOT IN (SELECT (account_number, read_date, hour) FROM subzone_cost) THEN 'no_price'
            WHEN (account_number, year, month) NOT IN (SELECT (account_number, year, month) FROM four_stmt) THEN 'account_left_out'
            ELSE 'billed' END AS fate
          FROM deliveries
        )
        SELECT year, month, fate, count(*) AS rows, coalesce(sum(usage_kwh), 0) AS kwh, count(DISTINCT account_number) AS accounts
        FROM fates GROUP BY year, month, fate"""

ACCOUNT_BILL_HISTORY = f"""WITH {_BILLS}
        SELECT b.account_number, b.year, b.month, a.description, b.initial_amount, b.four_month_amount, b.adjusted_cost
        FROM bills b JOIN accounts a ON a.account_number = b.account_number"""

PURCHASE_SAVINGS_REPORT = f"""WITH {_BILLS}
        SELECT g.agency, CASE WHEN b.month >= 5 THEN b.year ELSE b.year - 1 END AS capability_year, count(*) AS account_months,
               sum(b.four_month_amount) AS purchase_cost, sum(b.adjusted_cost) AS utility_cost,
               sum(b.adjusted_cost) - sum(b.four_month_amount) AS savings,
               (sum(b.adjusted_cost) - sum(b.four_month_amount)) / NULLIF(sum(b.adjusted_cost), 0) AS savings_share
        FROM bills b JOIN agencies g ON g.account_number = b.account_number
        WHERE b.four_month_amount IS NOT NULL AND b.adjusted_cost IS NOT NULL GROUP BY ALL"""

AGENCY_INVOICES = f"""WITH {_BILLS},
        lines AS (
          SELECT account_number, year * 12 + month - 1 AS i, initial_amount AS charge, NULL::DOUBLE AS correction
          FROM bills WHERE initial_amount IS NOT NULL
          UNION ALL
          SELECT account_number, year * 12 + month + 3, NULL, four_month_amount - coalesce(initial_amount, 0)
          FROM bills WHERE four_month_amount IS NOT NULL
        ),
        sums AS (
          SELECT g.agency, l.i, count(DISTINCT l.account_number) AS accounts,
                 {_cents("coalesce(sum(l.charge), 0)")} AS charges, {_cents("coalesce(sum(l.correction), 0)")} AS corrections
          FROM lines l JOIN agencies g ON g.account_number = l.account_number
          WHERE l.i IN (SELECT year * 12 + month - 1 FROM periods) GROUP BY g.agency, l.i
        )
        SELECT agency, CAST(i // 12 AS INTEGER) AS year, CAST(i % 12 + 1 AS INTEGER) AS month, accounts, charges, corrections,
               charges + corrections AS amount_due, sum(charges + corrections) OVER (PARTITION BY agency ORDER BY i) AS billed_to_date
        FROM sums"""


def resettlement_adjustments(steps: str) -> str:
    """The adjusted cost (by ``steps``) over two states of the readings, and their difference."""
    latest = """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
            PARTITION BY account_number, meter_number, read_date, hour
            ORDER BY loaded_at DESC, usage_kwh DESC NULLS LAST, kvarh DESC NULLS LAST, quality DESC NULLS LAST) AS rn
          FROM deliveries WHERE {}) WHERE rn = 1"""
    close = "loaded_at < date_trunc('month', read_date) + INTERVAL 4 MONTH"

    def cost(state: str) -> str:
        return f"(WITH meter_readings AS ({latest.format(state)}), {steps} SELECT year, month, account_number, cost FROM adjusted_stmt)"

    return f"""WITH deliveries AS (SELECT * FROM meter_readings),
        old AS {cost(close)}, new AS {cost("true")}
        SELECT year, month, account_number, old.cost AS closed_cost, new.cost AS current_cost,
               {_cents("(coalesce(new.cost, 0) - coalesce(old.cost, 0))")} AS adjustment
        FROM old FULL JOIN new USING (year, month, account_number)
        WHERE (account_number, year, month) IN (
          SELECT account_number, year(read_date), month(read_date) FROM deliveries WHERE NOT ({close}))"""
