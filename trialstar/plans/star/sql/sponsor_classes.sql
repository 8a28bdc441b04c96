-- The comparable sponsor classes and their labels.
FROM (
    VALUES
        ('INDUSTRY', 'Industry'),
        ('NIH', 'NIH'),
        ('OTHER_GOV', 'Other Government'),
        ('NETWORK', 'Network'),
        ('FED', 'Federal'),
        ('INDIV', 'Individual'),
        ('OTHER', 'Other')
) AS t(lead_sponsor_class, class_label)
