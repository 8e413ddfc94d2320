"""Plans that chain operators into reports, request serving, the panel table and ready-to-run jobs."""
