"""Reusable DataFrame operators: channel unions, snapshots, routing, working days."""
