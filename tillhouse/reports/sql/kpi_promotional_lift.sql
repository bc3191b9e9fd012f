WITH grouped AS (
    SELECT v.promotion_id, discount, discount_tier, @line_totals[]
    FROM sold_lines l
    LEFT JOIN promotion_versions v ON v.promotion_id = l.promotion_id AND @in_force[v; order_date]
    GROUP BY ALL),
compared AS (
    SELECT *, (SELECT @ratio[gross; units] FROM grouped WHERE promotion_id IS NULL) AS baseline
    FROM grouped WHERE promotion_id IS NOT NULL)
SELECT promotion_id, discount AS discount_percent, discount_tier, units AS total_promoted_units,
    lines AS total_promoted_transactions, gross AS gross_revenue_driven, net AS net_revenue_driven,
    @ratio[gross; units] AS avg_promoted_per_unit, baseline AS avg_baseline_per_unit,
    @ratio[gross - baseline * units; units] AS lift_per_unit_vs_baseline,
    @percent[returned; lines] AS promoted_return_rate_pct,
    @percent[net; sum(net) OVER ()] AS promo_revenue_contribution_pct,
    rank() OVER (ORDER BY net DESC) AS promotion_rank
FROM compared
