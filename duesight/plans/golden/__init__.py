"""The five canonical tables, and an audit of the changes made by data cleaning."""
