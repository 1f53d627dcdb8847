"""Weighing reports: ESRS E5-5 waste metrics, their audit trail and revisions, and additional breakdowns."""
