"""Inputs and outputs: sheet tables, workbook files, the outbox."""
