"""Ticket follow-up metrics: closure, action taken, validation and the validation backlog."""
