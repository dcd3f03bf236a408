"""Jobs that keep the dashboards and the report table up to date."""
