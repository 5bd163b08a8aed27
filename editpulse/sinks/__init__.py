"""File writers for the website and programme reports."""
