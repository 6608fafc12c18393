"""Typed reads and versioned writes of portfolio tables and request streams."""
