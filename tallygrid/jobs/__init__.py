"""Jobs that write data: revenue table builds, loads, upserts, refreshes and exports."""
