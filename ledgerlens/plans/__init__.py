"""Jobs composed from the operators: reports, models, charts and exports."""
