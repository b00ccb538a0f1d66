"""Inputs and outputs: stored tables, raw payloads, landing files."""
