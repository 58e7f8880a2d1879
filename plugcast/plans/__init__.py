"""Jobs that connect operators to their inputs and outputs. Each is safe to rerun after an interruption."""
