"""Jobs composed from the operators: batch run, report, benchmark, full run."""
