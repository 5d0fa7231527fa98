"""Column expressions for parsing LMS and CRM input and formatting CRM output."""
