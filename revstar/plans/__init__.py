"""Job plans: the star schema built from the exports, reports and load runs."""
