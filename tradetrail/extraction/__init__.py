"""Extract headers, roles and combined trades from parsed filing documents."""
