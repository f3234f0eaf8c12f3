"""Jobs composed from the operators: building the logs, the nightly archive cycle, and reports."""
