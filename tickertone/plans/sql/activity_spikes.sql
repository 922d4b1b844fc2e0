SELECT *, messages / nullif(baseline, 0) AS surge FROM spike_days
