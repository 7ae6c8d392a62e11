"""Load orchestration: manifests, reject budgets, run logs, scratch space and parallel execution."""
