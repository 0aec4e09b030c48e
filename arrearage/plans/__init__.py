"""Stages of the commission job and the reports, audits and checks built on them."""
