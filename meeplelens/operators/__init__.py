"""DataFrame-to-DataFrame operators: joins, statistics, reports and the
set, graph, time-series and model operators built on them."""
