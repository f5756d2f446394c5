"""DataFrame-to-DataFrame operators: typing, keys, rules, dimensions, KPIs, reports."""
