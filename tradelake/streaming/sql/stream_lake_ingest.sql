-- uses: lake_months
SELECT period, port_count, fx_count, trade_count, crop_count, quarantined,
       port_facts + trade_facts + origin_facts AS gold_rows, fob_brl, est_tonnes
FROM lake_months
